"""Jobs that prepare text corpora for training language models: sharding, language
identification, deduplication, decontamination, extraction, filtering, search, token files
and packing. Nothing outside this package imports it."""
