"""Operations for preparing language-model training data: cleaning, deduplication, mixing and packing."""
