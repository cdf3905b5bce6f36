"""Operations for preparing language-model training data: deduplication, search, mixing, quality, sharding, packing, scans."""
