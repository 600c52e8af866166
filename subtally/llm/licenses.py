"""Licence notice detection using exact phrase matching and an exact set-similarity join against notice templates.

Each text is split into overlapping blocks of words and tokenized into word bigrams. A block matches a template if it
contains enough of the template's bigrams, so edited and rewrapped notices match but scattered words do not.
Candidates are generated with the prefix, length and positional filters of Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection" (2008).
"""

import re
from collections.abc import Collection, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
)

from subtally.llm.rows import document_key
from subtally.operators.frames import collect_summary, create_small_df
from subtally.operators.joins import join_catalogue
from subtally.sources.scratch import materialize

# Matches runs of ASCII letters, digits and non-ASCII characters. Expects lowercase text.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases matched as exact word sequences, mapped to their licence labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard notice texts, mapped to their licence labels.
TEMPLATES = {
    "GNU Affero General Public License": "agpl",
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "Creative Commons Attribution License": "cc-by",
    "Licensed under CC BY 4.0": "cc-by",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Licensed under CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "Licensed under CC BY-ND": "cc-by-nd",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "Licensed under CC BY-SA": "cc-by-sa",
    "CC0 1.0 Universal": "cc0",
    "GNU Free Documentation License": "gfdl",
    "under the GNU General Public License": "gpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee": "isc",
    "GNU Lesser General Public License": "lgpl",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "under the MIT License": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "All rights reserved": "reserved",
    "This is free and unencumbered software released into the public domain": "unlicense",
}


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    percent: int = 80,
    stride: int = 20,
) -> DataFrame:
    """Return one row of licence findings for every row of `docs` (doc_id, text).

    n_words is the word count. n_base is the number of `BASE_PHRASES` matches, first_word and last_word are the word
    offsets of the first and last match, and base_labels lists their labels. `labels` also includes the label of any
    template with at least `percent` of its bigrams in a single block. score is the highest such containment ratio
    (0 if none), and notice_word is the word offset of the first block with that score.

    A block of 2 * `stride` words starts every `stride` words, so any passage of up to `stride` words is fully
    contained in one block. The stride is increased to the length of the longest template if needed.

    Null text is treated as empty. Rows with null or duplicate ids are scanned independently.
    """
    template_bigrams = [
        (label, extract_bigrams(text)) for text, label in templates.items()
    ]
    if (
        not template_bigrams
        or not all(bigrams for _, bigrams in template_bigrams)
        or not 0 < percent <= 100
    ):
        raise ValueError(
            "templates need two words or more, and the containment must be from 1 to 100 percent"
        )
    vocabulary = sorted(
        {bigram for _, bigrams in template_bigrams for bigram in bigrams}
    )
    stride = max(stride, *(len(bigrams) + 1 for _, bigrams in template_bigrams))

    words = regexp_extract_all(lower(coalesce("text", lit(""))), lit(WORD_PATTERN), 0)
    tokenized = docs.select(document_key().alias("document"), words.alias("words"))
    scanned = materialize(
        tokenized.withColumn("pairs", _lookup_bigrams(vocabulary)).select(
            "document",
            size("words").cast("long").alias("n_words"),
            concat(
                *(
                    _find_phrase_positions(phrase, label)
                    for phrase, label in BASE_PHRASES.items()
                )
            ).alias("places"),
            _build_token_blocks(stride).alias("blocks"),
        )
    )
    blocks = scanned.select("document", posexplode("blocks").alias("block", "pairs"))
    matches = _containment_join(
        blocks, template_bigrams, _sort_tokens_by_frequency(blocks, vocabulary), percent
    )
    best_match = F.max(struct("share", (-col("block")).alias("back"))).alias("best")
    notices = matches.groupBy("document").agg(
        collect_set("label").alias("found"), best_match
    )
    return scanned.join(notices, "document", "left").select(
        "document.doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.start").cast("long").alias("first_word"),
        array_max("places.start").cast("long").alias("last_word"),
        _format_labels(col("places.label")).alias("base_labels"),
        _format_labels(concat("places.label", coalesce("found", array()))).alias(
            "labels"
        ),
        coalesce("best.share", lit(0.0)).alias("score"),
        (-col("best.back").cast("long") * stride).alias("notice_word"),
    )


def extract_bigrams(text: str) -> list[str]:
    """Tokenize a template into lowercase word bigrams, each joined by a space."""
    return [" ".join(pair) for pair in pairwise(re.findall(WORD_PATTERN, text.lower()))]


def _find_phrase_positions(phrase: str, label: str) -> Column:
    """Return (start, label) for each occurrence of `phrase` in `words`. Skip texts that lack its last word."""
    phrase_words = phrase.split()
    starts = F.filter(
        sequence(lit(0), size("words") - 1),
        lambda pos: (get("words", pos) == phrase_words[0])
        & (F.slice("words", pos + 1, len(phrase_words)) == lit(phrase_words)),
    )
    starts = when(array_contains("words", phrase_words[-1]), starts).otherwise(array())
    return transform(
        starts, lambda pos: struct(pos.alias("start"), lit(label).alias("label"))
    )


def _lookup_bigrams(vocabulary: Sequence[str]) -> Column:
    """Return the bigram starting at each position in `words`.

    Bigrams that appear in no template become null, since they cannot contribute to any overlap.
    """
    first_words = sorted({bigram.split(" ")[0] for bigram in vocabulary})

    def lookup_bigram(word: Column, pos: Column) -> Column:
        bigram = concat(word, lit(" "), get("words", pos + 1))
        return when(word.isin(first_words) & bigram.isin(vocabulary), bigram)

    return transform("words", lookup_bigram)


def _build_token_blocks(stride: int) -> Column:
    """Return the distinct in-vocabulary bigrams of each block."""
    starts = sequence(lit(1), greatest(size("pairs") - stride, lit(1)), lit(stride))
    return transform(
        starts,
        lambda pos: array_distinct(
            array_compact(F.slice("pairs", pos, 2 * stride - 1))
        ),
    )


def _sort_tokens_by_frequency(
    blocks: DataFrame, vocabulary: Collection[str]
) -> list[str]:
    """Sort the template bigrams by the number of blocks in the corpus that contain them, rarest first."""
    counts = blocks.select(explode("pairs").alias("pair")).groupBy("pair").count()
    frequencies = dict(collect_summary(counts, len(vocabulary)))
    return sorted(vocabulary, key=lambda bigram: (frequencies.get(bigram, 0), bigram))


def _containment_join(
    blocks: DataFrame,
    template_bigrams: Sequence[tuple[str, list[str]]],
    token_order: list[str],
    percent: int,
) -> DataFrame:
    """Return (document, block, label, share) for each matching block and template. The result may contain duplicates."""
    token_ranks = {bigram: rank for rank, bigram in enumerate(token_order, 1)}
    prefix_rows = []
    for label, bigrams in template_bigrams:
        tokens = sorted({token_ranks[bigram] for bigram in bigrams})
        min_overlap = -(-len(tokens) * percent // 100)
        # Prefix filter: a block containing none of these rarest tokens cannot reach the minimum overlap.
        prefix_rows += [
            (token, label, tokens, min_overlap)
            for token in tokens[: len(tokens) - min_overlap + 1]
        ]
    prefixes = create_small_df(
        blocks.sparkSession,
        prefix_rows,
        "token long, label string, wanted array<long>, needed int",
    )

    sorted_ranks = array_sort(
        transform("pairs", lambda bigram: array_position(lit(token_order), bigram))
    )
    probes = (
        blocks.filter(size("pairs") > 0)
        .select("document", "block", sorted_ranks.alias("tokens"))
        .select("*", posexplode("tokens").alias("position", "token"))
    )
    length_filter = size("tokens") >= col("needed")
    positional_filter = size("tokens") - col("position") >= col("needed")
    overlap = size(array_intersect("tokens", "wanted"))
    return (
        join_catalogue(probes, prefixes, "token")
        .filter(length_filter & positional_filter & (overlap >= col("needed")))
        .select("document", "block", "label", (overlap / size("wanted")).alias("share"))
    )


def _format_labels(labels: Column) -> Column:
    return array_join(array_sort(array_distinct(labels)), ",")
