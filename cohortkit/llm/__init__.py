"""Preparing text corpora for language-model training: packing, archive audits,
decontamination, language and quality scoring, deduplication, extraction, chat
formatting and sharding."""
