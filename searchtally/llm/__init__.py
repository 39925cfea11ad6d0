"""Operations that prepare text, page and vector collections for training
language models: deduplication, filtering, masking, mixing, packing and
materialisation.  Nothing else in the library imports this package."""
