"""Operations for preparing language-model training data: filtering, deduplication, encoding, packing."""
