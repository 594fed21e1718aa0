"""Detect licenses using an exact containment join between text blocks and license templates.

Candidate filtering follows Xiao et al., "Efficient similarity joins for near duplicate detection"
(WWW 2008). Tokens are word bigrams, so word order matters and the German word "mit" does not match
a license. Tokens absent from every template cannot contribute to an overlap and are dropped before
the first shuffle, leaving only a small fraction of a typical text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain, pairwise
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    inline,
    posexplode,
    sort_array,
    struct,
    when,
)

from planlake.llm.columns import (
    DOCUMENT_KEY_COLUMN,
    document_key,
    text_or_empty,
    flatten_distinct,
    join_document_results,
)
from planlake.llm.tables import join_table
from planlake.llm.words import bare_words, iter_text_chunks
from planlake.llm.workers import map_values
from planlake.session import materialize

CONTAINMENT = 0.8
MIN_BLOCK_STEP = 32

Token = tuple[bytes, bytes]

_BLOCK_KEY = [DOCUMENT_KEY_COLUMN, "step", "start"]
_OCCURRENCES_TYPE = pa.list_(pa.struct({"position": pa.int32(), "token": pa.int64()}))


@dataclass(frozen=True)
class Template:
    """Reference text that identifies a license, from two words up to the full license.

    Results identify the template by ``name``, falling back to ``text`` if the name is empty.
    """

    label: str
    text: str
    name: str = ""

    def tokens(self) -> list[Token]:
        """Return the template's word bigrams in order."""
        return list(pairwise(bare_words(self.text.encode())))


BASE_TEMPLATES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)
# Common license names, plus distinctive sentences from some of their standard notices.
DEFAULT_TEMPLATES = (
    *BASE_TEMPLATES,
    Template("agpl", "Affero General Public License"),
    Template("apache", "Apache License"),
    Template("apache", "http://www.apache.org/licenses/LICENSE-2.0"),
    Template("bsd", "BSD License"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met",
    ),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("gpl", "GNU GPL"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose "
        "with or without fee is hereby granted",
    ),
    Template("lgpl", "Lesser General Public License"),
    Template("mit", "MIT License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy "
        "of this software and associated documentation files",
    ),
    Template("mpl", "Mozilla Public License"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def with_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    min_containment: float = CONTAINMENT,
    id_column: str = "doc_id",
    text_column: str = "text",
    output: str = "licenses",
) -> DataFrame:
    """Add an array of the templates whose containment in any block is at least ``min_containment``.

    Matching ignores ASCII case and punctuation. Each template is compared with blocks that overlap
    by half and are at least twice its length, so a notice always fits in one block regardless of
    line wrapping, and templates match independently. Each entry contains the ``label``, the
    ``template``, its best ``score``, the start offsets of the matching ``blocks``, and the offsets
    of exact matches as ``places``. Offsets are zero-based word positions. Entries are sorted by
    label and template, and the threshold is inclusive.

    Null or empty text produces an empty array. Long texts are scanned in full, and duplicate rows
    get the same result. An existing ``output`` column is overwritten.
    """
    template_tokens = {template: template.tokens() for template in templates}
    if (
        not template_tokens
        or not all(template_tokens.values())
        or not 0 < min_containment <= 1
    ):
        raise ValueError(
            "Expected templates of two words or more, and a containment in (0, 1]"
        )
    spark = docs.sparkSession
    key = document_key(id_column, text_column)
    vocabulary = sorted(
        {token for tokens in template_tokens.values() for token in tokens}
    )
    texts = docs.select(
        key.alias(DOCUMENT_KEY_COLUMN), text_or_empty(text_column).alias("text")
    )
    occurrences = materialize(_find_token_occurrences(texts, vocabulary))

    ranks = _rank_tokens_by_frequency(occurrences, len(vocabulary))
    rank_by_token = dict(zip(vocabulary, ranks))
    ranked = [
        _build_ranked_template(i, template, rank_by_token, min_containment)
        for i, template in enumerate(template_tokens)
    ]
    blocks = materialize(_build_blocks(occurrences, ranks, ranked))
    document_matches = materialize(_group_matches_by_document(_matches(blocks, ranked)))
    return join_document_results(
        docs,
        key,
        document_matches,
        lambda entries: struct(coalesce(entries, array()).alias(output)),
    )


def _find_token_occurrences(texts: DataFrame, vocabulary: Sequence[Token]) -> DataFrame:
    """Return the document key, ``position`` and ``token`` ID of each vocabulary token occurrence."""
    token_ids = {token: token_id for token_id, token in enumerate(vocabulary)}

    def find_known_tokens(text: bytes) -> list[tuple[int, int]]:
        tokens = enumerate(
            pairwise(chain.from_iterable(map(bare_words, iter_text_chunks(text))))
        )
        return [
            (position, token_ids[token])
            for position, token in tokens
            if token in token_ids
        ]

    occurrences = map_values(
        texts.sparkSession,
        col("text").cast("binary"),
        find_known_tokens,
        _OCCURRENCES_TYPE,
    )
    return texts.select(DOCUMENT_KEY_COLUMN, inline(occurrences))


def _rank_tokens_by_frequency(occurrences: DataFrame, n_tokens: int) -> list[int]:
    """Return each token's rank by ascending corpus frequency, indexed by token ID."""
    counts = dict(occurrences.groupBy("token").count().collect())
    sorted_tokens = sorted(range(n_tokens), key=lambda token: counts.get(token, 0))
    return sorted(range(n_tokens), key=sorted_tokens.__getitem__)


class _RankedTemplate(NamedTuple):
    """A template encoded as a ``sequence`` of token ranks.

    ``size`` is the distinct token count and ``needed`` is the minimum overlap for a match.
    """

    number: int
    label: str
    template: str
    sequence: list[int]
    size: int
    needed: int
    # Block stride, rounded up to a power of two so that templates of similar length share blocks.
    step: int

    def prefix(self) -> list[int]:
        """Return the ranks of the rarest tokens, at least one of which must occur in any match."""
        return sorted(set(self.sequence))[: self.size - self.needed + 1]


def _build_ranked_template(
    template_id: int,
    template: Template,
    ranks: Mapping[Token, int],
    min_containment: float,
) -> _RankedTemplate:
    sequence = [ranks[token] for token in template.tokens()]
    name = template.name or template.text
    size = len(set(sequence))
    min_overlap = ceil(Fraction(str(min_containment)) * size)
    step = max(MIN_BLOCK_STEP, 1 << (len(sequence) - 1).bit_length())
    return _RankedTemplate(
        template_id, template.label, name, sequence, size, min_overlap, step
    )


def _build_blocks(
    occurrences: DataFrame, ranks: Sequence[int], templates: Sequence[_RankedTemplate]
) -> DataFrame:
    """Group token occurrences into overlapping blocks.

    ``placed`` lists (position, rank) pairs in text order; ``holds`` lists the sorted distinct ranks.
    """
    token_by_rank = {rank: token for token, rank in enumerate(ranks)}
    step_ranks = sorted(
        {(template.step, rank) for template in templates for rank in template.sequence}
    )
    lookup_rows = [
        {"token": token_by_rank[rank], "rank": rank, "step": step}
        for step, rank in step_ranks
    ]
    block_start = col("position") - col("position") % col("step")
    return (
        join_table(
            occurrences,
            pa.Table.from_pylist(lookup_rows),
            ["token"],
            [DOCUMENT_KEY_COLUMN, "position"],
        )
        .withColumn(
            "start",
            explode(array(block_start - col("step"), block_start).cast("array<int>")),
        )
        .filter(col("start") >= 0)
        .groupBy(*_BLOCK_KEY)
        .agg(sort_array(collect_set(struct("position", "rank"))).alias("placed"))
        .withColumn("holds", sort_array(array_distinct("placed.rank")))
    )


def _find_candidates(
    blocks: DataFrame, templates: Sequence[_RankedTemplate]
) -> DataFrame:
    """Return (block, template ``number``) pairs passing the prefix, length and positional filters."""
    prefix_index = [
        {
            "step": template.step,
            "rank": rank,
            "number": template.number,
            "needed": template.needed,
        }
        for template in templates
        for rank in template.prefix()
    ]
    n_tokens = col("n_held")
    min_overlap = col("needed")
    length_filter = n_tokens >= min_overlap
    # Starting at the rarest shared token, enough tokens must remain to reach the minimum overlap.
    positional_filter = n_tokens - col("n_rarer") >= min_overlap
    probes = blocks.withColumn("n_held", F.size("holds")).select(
        *_BLOCK_KEY, n_tokens, posexplode("holds").alias("n_rarer", "rank")
    )
    prefix_matches = join_table(
        probes, pa.Table.from_pylist(prefix_index), ["step", "rank"], _BLOCK_KEY
    )
    return (
        prefix_matches.filter(length_filter & positional_filter)
        .select(*_BLOCK_KEY, "number")
        .distinct()
    )


def _matches(blocks: DataFrame, templates: Sequence[_RankedTemplate]) -> DataFrame:
    """Return the candidates whose exact overlap meets the containment threshold."""
    template_table = pa.Table.from_pylist(
        [template._asdict() for template in templates]
    )
    candidates = blocks.join(_find_candidates(blocks, templates), _BLOCK_KEY)
    overlap = F.size(array_intersect("holds", "sequence"))
    return (
        join_table(candidates, template_table, ["number"], _BLOCK_KEY)
        .filter(overlap >= col("needed"))
        .withColumns(
            {"score": overlap / col("size"), "places": _exact_match_positions()}
        )
    )


def _exact_match_positions() -> Column:
    """Return the start position of each contiguous match of a template's sequence in a block."""
    sequence = col("sequence")
    length = F.size("sequence")

    def is_match_start(token: Column, index: Column) -> Column:
        is_contiguous = (
            get("placed", index + length - 1)["position"] - token["position"]
            == length - 1
        )
        ranks_match = F.slice("placed", index + 1, length)["rank"] == sequence
        return when(
            (token["rank"] == sequence[0]) & is_contiguous, ranks_match
        ).otherwise(False)

    return F.filter("placed", is_match_start)["position"]


def _group_matches_by_document(matches: DataFrame) -> DataFrame:
    entries = matches.groupBy(DOCUMENT_KEY_COLUMN, "label", "template").agg(
        F.max("score").alias("score"),
        sort_array(collect_set("start")).alias("blocks"),
        flatten_distinct(collect_set("places")).alias("places"),
    )
    entry = struct("label", "template", "score", "blocks", "places")
    return entries.groupBy(DOCUMENT_KEY_COLUMN).agg(
        sort_array(collect_list(entry)).alias("entries")
    )
