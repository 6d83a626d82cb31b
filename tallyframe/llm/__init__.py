"""Preparing large text corpora for language-model training: language identification, exact and
near duplicates, token counts, licence notices, source mixing, sequence packing, language-model
scores, URL rules, nearest-neighbour search, web archives, texts rearranged for filling in their
middle, and conversation repair."""
