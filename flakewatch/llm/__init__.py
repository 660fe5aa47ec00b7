"""Operations of a training-data pipeline: filters, language models, near-duplicate joins, packing."""
