"""Operators that prepare a text corpus for language model training. See this package's README."""

from basketlab.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from basketlab.llm.language_id import identify_languages, train_language_filter
from basketlab.llm.line_dedup import remove_repeated_lines
from basketlab.llm.lm_scoring import Training, score_documents
from basketlab.llm.mixing import Recipe, mix_sources, plan_mix
from basketlab.llm.near_dedup import (
    Similarity,
    drop_near_duplicates,
    mark_near_duplicates,
)
from basketlab.llm.packing import assemble_sequences, pack_documents
from basketlab.llm.quality import Rule, filter_quality, judge_quality
from basketlab.llm.repeated_spans import remove_repeated_spans
from basketlab.llm.sharding import assign_shards, write_shards
from basketlab.llm.support.workspace import temporary_work_tables

__all__ = [
    "Recipe",
    "Rule",
    "Similarity",
    "Training",
    "assemble_sequences",
    "assign_shards",
    "drop_exact_duplicates",
    "drop_near_duplicates",
    "filter_quality",
    "identify_languages",
    "judge_quality",
    "mark_exact_duplicates",
    "mark_near_duplicates",
    "mix_sources",
    "pack_documents",
    "plan_mix",
    "remove_repeated_lines",
    "remove_repeated_spans",
    "score_documents",
    "temporary_work_tables",
    "train_language_filter",
    "write_shards",
]
