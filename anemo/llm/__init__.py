"""Operations on text corpora: deduplication, scoring, classification, mixing, packing, archives."""
