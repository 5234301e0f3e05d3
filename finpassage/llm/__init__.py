"""Operations of a large-scale training-data pipeline: cleaning, scoring, deduplicating and packing documents."""
