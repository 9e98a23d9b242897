"""Preparation of text corpora for language-model training: language and
toxicity filters, near-duplicate and repeated-passage removal, tokenization,
packing, sharding and vector search."""
