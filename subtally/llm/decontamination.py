"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Both sides are normalized to templates that replace these values with typed placeholders, and sliding windows over the
templates are joined on their hashes. Matching windows at the same document-to-item offset form an alignment, which is
valid only if its slots are substituted consistently: two mentions of Tom in the item cannot map to Ann and Bob.

A substitution may also change the token count, as from Tom to Mary Ann or from 25 to twenty-five. A text with
consecutive placeholders of the same type therefore gets a second template variant, with each run merged into one slot.

Two kinds of window are insufficient evidence alone: those with few fixed words and changed values, and seeds. A seed is
a half-width window of a short item that anchors a comparison of the whole item with the document, so that a single word
substitution cannot prevent a match. Both count only in a tentative alignment, which must cover the item by itself.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
    zip_with,
)

from subtally.llm.rows import document_key, filter_by_ids
from subtally.operators.frames import collect_summary
from subtally.operators.joins import split_by_keys
from subtally.sources.scratch import materialize

# Matches words, numbers with their separators, and unit symbols. Other punctuation is ignored.
_TOKEN_PATTERN = r"[a-zA-Z\p{L}\p{M}]+|\d(?:[\d.,]*\d)?|[%°\p{Sc}]|\p{N}+"
NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words, and units of length, mass, volume, time, money and proportion.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet ft yard
    yards mile miles mph kph mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml l liter liters litre litres cup cups gallon gallons second seconds minute minutes hour hours day days week
    weeks month months year years $ € £ ¥ cent cents dollar dollars euro euros yen % percent ° degree degrees
""".split()

# A window with fewer fixed words is ambiguous: it must match verbatim, or the rest of the item must match too.
MIN_FIXED_WORDS = 3
# Matches on shorter items, such as "Yes.", are indistinguishable from chance.
MIN_ITEM_TOKENS = 4
BROADCAST_WINDOWS = 250_000


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.8,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Return one row per matching document-item pair from `docs` (doc_id, text) and `benchmark` (item_id, text).

    matched_tokens counts the item's tokens in matching windows of consistent alignments, and coverage is their
    fraction of the item. A match must reach `min_tokens` or `min_coverage`; items shorter than `window` must match in
    full. An alignment is consistent if at least `min_consistency` of its slot substitutions are one-to-one.
    reparameterised indicates whether any value was changed, and first_token is the match's offset in the document.

    A tentative alignment must reach `min_coverage` and preserve `MIN_FIXED_WORDS` of the item's words, capitalised or
    not, or all of them if it has fewer. An item containing only numbers and units must match verbatim.
    """
    # One substituted word can leave a full window of tokens unmatched, which only items longer than this can tolerate.
    max_short_length = min_tokens + window - 1
    item_windows = materialize(_build_item_windows(benchmark, window, max_short_length))
    counts_by_width = dict(
        collect_summary(item_windows.groupBy("width").count(), window)
    )

    doc_templates = _build_templates(
        docs.select(document_key().alias("document"), "text"), lit(True)
    )
    context_size = when(
        col("width") == _seed_width(window), max_short_length - col("width")
    ).otherwise(0)
    doc_windows = _build_sliding_windows(
        doc_templates, sorted(counts_by_width) or [window]
    )
    item_windows = item_windows.drop("width")
    # Slicing the context costs more than hashing a window, so defer it until after the join or prefilter.
    if sum(counts_by_width.values()) <= BROADCAST_WINDOWS:
        hits = _with_context(
            doc_windows.join(broadcast(item_windows), "hash"), context_size
        )
    else:
        candidates, _ = split_by_keys(doc_windows, item_windows.select("hash"))
        hits = _with_context(candidates, context_size).join(item_windows, "hash")
    hits = hits.filter(coalesce(col("merged") == col("item_merged"), lit(True)))
    alignments = _build_alignments(
        _find_matching_parts(hits, min_coverage), min_coverage
    )

    matched_positions = alignments.filter(
        col("consistency") >= min_consistency
    ).withColumn("place", explode("places"))
    matches = matched_positions.groupBy("document", "item").agg(
        F.size(collect_set("place")).alias("matched_tokens"),
        bool_or("is_changed").alias("reparameterised"),
        F.min("first_token").alias("first_token"),
    )
    return (
        matches.withColumn("coverage", col("matched_tokens") / col("item.n_tokens"))
        .filter(
            (col("matched_tokens") >= min_tokens) | (col("coverage") >= min_coverage)
        )
        .select(
            "document",
            "item.item_id",
            "matched_tokens",
            "coverage",
            "reparameterised",
            "first_token",
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return (doc_id, contaminated, n_items, coverage, reparameterised) per row, using `find_benchmark_matches`.

    coverage is the maximum over matched items, or 0 if there are none. Null texts, empty texts and an empty benchmark
    yield no matches. Duplicate items count once. Rows with null or duplicate ids are evaluated independently.
    """
    matches = find_benchmark_matches(docs, benchmark, **options)
    match_stats = matches.groupBy("document").agg(
        count("*").alias("n_items"),
        F.max("coverage").alias("coverage"),
        bool_or("reparameterised").alias("changed"),
    )
    docs_with_stats = docs.select(document_key().alias("document")).join(
        match_stats, "document", "left"
    )
    return docs_with_stats.select(
        "document.doc_id",
        isnotnull("n_items").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("coverage", lit(0.0)).alias("coverage"),
        coalesce("changed", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the rows of `docs` for which `find_benchmark_matches` finds no match."""
    contaminated_keys = materialize(
        find_benchmark_matches(docs, benchmark, **options).select("document")
    )
    return filter_by_ids(docs, contaminated_keys, "left_anti", document_key())


def _build_templates(texts: DataFrame, mask_names: Column) -> DataFrame:
    """Replace `text` with its lowercased `words` and a `template` array with one entry per token.

    Any mixed-case word is treated as a name regardless of position, since a question can be pasted mid-sentence.
    """

    def mask_token(token: Column, word: Column) -> Column:
        return (
            when(
                word.isin(NUMBER_WORDS + UNITS),
                when(word.isin(UNITS), UNIT).otherwise(NUMBER),
            )
            .when(word < ":", NUMBER)
            .when(mask_names & (token != word) & (token != upper(token)), NAME)
            .otherwise(word)
        )

    return (
        texts.withColumn(
            "tokens",
            regexp_extract_all(coalesce("text", lit("")), lit(_TOKEN_PATTERN), 0),
        )
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn("template", zip_with("tokens", "words", mask_token))
        .drop("text", "tokens")
    )


def _expand_template_variants(templates: DataFrame) -> DataFrame:
    """Emit each template with and without placeholder runs `merged`. `bounds` holds each part's offset, plus the end.

    If a text has no runs, both variants are identical, so a single row is emitted with `merged` set to null.
    """

    def is_boundary(index: Column) -> Column:
        kind = get("template", index)
        return ~(
            kind.eqNullSafe(get("template", index - 1)) & kind.isin(NUMBER, NAME, UNIT)
        )

    offsets = sequence(lit(0), F.size("template"))
    return (
        templates.withColumn("readings", array(offsets, F.filter(offsets, is_boundary)))
        .withColumn("has_runs", F.size(col("readings")[1]) < F.size(col("readings")[0]))
        .select(
            "*",
            posexplode(F.slice("readings", 1, col("has_runs").cast("int") + 1)).alias(
                "merged", "bounds"
            ),
        )
        .withColumn("merged", when(col("has_runs"), col("merged") == 1))
        .drop("readings", "has_runs")
    )


def _build_sliding_windows(templates: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Build hashed windows of each width for every variant. `start` and `width` are measured in template parts."""
    start = col("start")
    width = col("width")
    n_parts = F.size("bounds") - 1
    part_hashes = [get("part_hashes", start + offset) for offset in range(max(widths))]
    window_hashes = [
        when(width == size, xxhash64(*part_hashes[:size])) for size in widths
    ]
    return (
        _expand_template_variants(templates)
        .withColumn(
            "part_hashes",
            transform("bounds", lambda offset: xxhash64(get("template", offset))),
        )
        .withColumn("width", explode(lit(list(widths))))
        .withColumn(
            "start", explode(sequence(lit(0), greatest(n_parts - min(widths), lit(0))))
        )
        .filter(start + width <= n_parts)
        .withColumn("hash", coalesce(*window_hashes, lit(0)))
    )


def _with_context(windows: DataFrame, context_size: Column) -> DataFrame:
    """Add a context slice covering each window and up to `context_size` parts on either side.

    `values` holds its words, `shapes` its template and `edges` its part bounds. `lead` counts parts before the window.
    """
    start_part = greatest(col("start") - context_size, lit(0))
    end_part = least(col("start") + col("width") + context_size, F.size("bounds") - 1)
    start_token = get("bounds", start_part)
    end_token = get("bounds", end_part)
    return windows.withColumns(
        {
            "lead": col("start") - start_part,
            "values": F.slice("words", start_token + 1, end_token - start_token),
            "shapes": F.slice("template", start_token + 1, end_token - start_token),
            "edges": F.slice("bounds", start_part + 1, end_part - start_part + 1),
        }
    )


def _seed_width(window: int) -> int:
    """Return the number of consecutive words in a window guaranteed to survive a single word substitution."""
    return max(window // 2, 1)


def _build_item_windows(
    benchmark: DataFrame, window: int, max_short_length: int
) -> DataFrame:
    """Build each item's windows with and without name masking, since names are undetectable in single-case copies.

    Items with `window` to `max_short_length` parts also get seeds, which include the whole item as context.
    """
    variants = benchmark.select(
        "item_id",
        "text",
        xxhash64("text").alias("text_hash"),
        explode(lit([True, False])).alias("with_names"),
    )
    widths = sorted(
        {_seed_width(window), *range(min(MIN_ITEM_TOKENS, window), window + 1)}
    )
    n_parts = F.size("bounds") - 1
    windows = (
        _build_sliding_windows(_build_templates(variants, col("with_names")), widths)
        .withColumn(
            "is_seed",
            (col("width") == _seed_width(window))
            & n_parts.between(window, max_short_length),
        )
        .withColumn("is_seed", col("is_seed") & (col("width") < window))
        .filter(col("is_seed") | (col("width") == least(n_parts, lit(window))))
    )
    kinds = transform(
        F.slice("edges", 1, F.size("edges") - 1), lambda offset: get("template", offset)
    )
    n_fixed_words = F.size(F.filter(kinds, lambda kind: ~kind.isin(NUMBER, NAME, UNIT)))
    n_words = F.size(F.filter("template", lambda kind: ~kind.isin(NUMBER, UNIT))).alias(
        "n_words"
    )
    return (
        _with_context(windows, when(col("is_seed"), max_short_length).otherwise(0))
        .select(
            "hash",
            "width",
            "is_seed",
            struct(
                "item_id", "text_hash", F.size("template").alias("n_tokens"), n_words
            ).alias("item"),
            *(
                col(name).alias(f"item_{name}")
                for name in ("merged", "start", "lead", "values", "edges")
            ),
            kinds.alias("kinds"),
            (n_fixed_words >= MIN_FIXED_WORDS).alias("is_telling"),
        )
        .distinct()
    )


def _find_matching_parts(hits: DataFrame, min_coverage: float) -> DataFrame:
    """Explode each hit into matching parts, indexed by `step` in the document's context and `item_step` in the item's.

    Every hit contributes to the `tentative` alignment at its offset; hits that are sufficient alone also contribute
    to the firm alignment. Seeds whose context falls below `min_coverage` are dropped here, before the shuffle.
    """
    shift = col("lead") - col("item_lead")
    context_start = get("edges", 0)

    def part_matches(index: Column) -> Column:
        return get("shapes", get("edges", index + shift) - context_start) == get(
            "kinds", index
        )

    matched_indices = F.filter(sequence(lit(0), F.size("kinds") - 1), part_matches)
    n_matched_tokens = aggregate(
        matched_indices,
        lit(0),
        lambda acc, i: acc + get("item_edges", i + 1) - get("item_edges", i),
    )
    passes_seed_check = ~col("is_seed") | (
        n_matched_tokens / col("item.n_tokens") >= min_coverage
    )

    start = get("edges", col("lead"))
    end = get("edges", col("lead") + col("width"))
    is_verbatim = F.slice("values", start - context_start + 1, end - start) == col(
        "item_values"
    )
    return (
        hits.withColumn("is_firm", ~col("is_seed") & (col("is_telling") | is_verbatim))
        .withColumn(
            "item_step",
            explode(
                when(
                    col("is_firm") | ((col("item.n_words") > 0) & passes_seed_check),
                    matched_indices,
                )
            ),
        )
        .withColumn(
            "tentative",
            explode(when(col("is_firm"), lit([True, False])).otherwise(lit([True]))),
        )
        .withColumns(
            {"step": col("item_step") + shift, "kind": get("kinds", col("item_step"))}
        )
    )


def _build_alignments(parts: DataFrame, min_coverage: float) -> DataFrame:
    """Group parts by offset into alignments, with their matched item positions (`places`) and slot consistency.

    An alignment holds at most two entries per item token, however long or repetitive the document is. An alignment with
    merged runs is kept only if a value inside the item changed length; the unmerged variant handles all other cases.
    """

    def get_part_bounds(prefix: str) -> tuple[Column, Column]:
        return get(f"{prefix}edges", col(f"{prefix}step")), get(
            f"{prefix}edges", col(f"{prefix}step") + 1
        )

    def get_part_words(prefix: str) -> Column:
        start, end = get_part_bounds(prefix)
        return F.slice(
            f"{prefix}values", start - get(f"{prefix}edges", 0) + 1, end - start
        )

    start, end = get_part_bounds("item_")
    parts = parts.withColumns(
        {
            "merged": coalesce("merged", "item_merged", lit(False)),
            "old": get_part_words("item_"),
            "new": get_part_words(""),
            "is_inner": (start > 0) & (end < col("item.n_tokens")),
        }
    )
    positions = sequence(start, end - 1)
    is_preserved_word = ~col("kind").isin(NUMBER, UNIT) & (
        F.size(array_except("old", "new")) == 0
    )
    slot = when(col("kind").isin(NUMBER, NAME, UNIT), struct("kind", "old", "new"))
    may_overrun = col("merged") & ~col("is_inner")
    alignments = parts.groupBy(
        "document", "item", "merged", "tentative", col("start") - col("item_start")
    ).agg(
        F.min(get("edges", col("step"))).alias("first_token"),
        array_distinct(flatten(collect_set(positions))).alias("places"),
        F.size(
            array_distinct(flatten(collect_set(when(is_preserved_word, positions))))
        ).alias("kept_words"),
        collect_set(when(~may_overrun, slot)).alias("slots"),
        collect_set(when(may_overrun, slot)).alias("outer_slots"),
        bool_or(col("is_inner") & (F.size("old") != F.size("new"))).alias("is_resized"),
    )
    n_one_to_one = least(
        F.size(array_distinct("slots.old")), F.size(array_distinct("slots.new"))
    )
    has_min_coverage = F.size("places") / col("item.n_tokens") >= min_coverage
    has_min_words = col("kept_words") >= least("item.n_words", lit(MIN_FIXED_WORDS))
    return (
        alignments.filter(~col("merged") | col("is_resized"))
        .filter(~col("tentative") | (has_min_coverage & has_min_words))
        .withColumn(
            "slots",
            concat(
                "slots",
                F.filter("outer_slots", lambda outer: ~_matches_inner_slot(outer)),
            ),
        )
        .select(
            "document",
            "item",
            "first_token",
            "places",
            coalesce(try_divide(n_one_to_one, F.size("slots")), lit(1.0)).alias(
                "consistency"
            ),
            exists("slots", lambda slot: slot["old"] != slot["new"]).alias(
                "is_changed"
            ),
        )
    )


def _matches_inner_slot(outer: Column) -> Column:
    """Check whether a run at an item boundary matches an inner slot, ignoring extra words as in "Task: Mary Ann"."""
    return exists(
        "slots",
        lambda slot: (slot["old"] == outer["old"])
        & (F.size(array_except(slot["new"], outer["new"])) == 0),
    )
