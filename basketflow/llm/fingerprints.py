"""Document fingerprints by winnowing over grams of five characters.

White space is left out, and every run of five characters has a 31-bit hash.  In
every window of 64 neighbouring grams the smallest hash is chosen, the rightmost
on a tie, and kept with its position.  Two texts that share a run of 68
characters (64 + 5 - 1) therefore share a chosen gram.  Windows also reach over
both ends of the text, so that its first and last gram are always chosen: texts
of any length that begin or end with the same five characters share one, too.

A chosen gram is one BIGINT: its hash in the upper bits, and in the lower 31
bits the position counted down, so that the plain minimum of a window breaks
ties to the right.  All of it is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.session import bounded_broadcast

GRAM_CHARS = 5
WINDOW_GRAMS = 64
PRIME = 2**31 - 1
POSITIONS = 2**31
# Documents whose successor is found in one task.
BLOCK_IDS = 2048


def with_fingerprint(df: DataFrame, text: str, out: str) -> DataFrame:
    """``df`` with array column ``out``: the chosen grams of column ``text`` in
    page order, each as hash * 2^31 + (2^31 - 1 - position).

    Positions count characters other than white space.  A text of fewer than
    five is one gram, and a NULL or blank text has none.  Each step is a column
    of its own, which the next one reads more than once, so that the optimizer
    keeps it from being computed again.
    """
    steps = df.withColumn("_chars", F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", ""))
    # Looks ahead over a whole gram at every character.
    grams = F.when(F.length("_chars") < GRAM_CHARS, F.array("_chars")).otherwise(
        F.regexp_extract_all("_chars", F.lit(f"(?s)(?=(.{{{GRAM_CHARS}}}))."), F.lit(1))
    )
    keys = F.transform(grams, lambda g, i: F.crc32(g) % PRIME * POSITIONS + (POSITIONS - 1 - i))
    beyond = F.array_repeat(F.lit(2**63 - 1), WINDOW_GRAMS - 1)
    steps = steps.withColumn("_m1", F.concat(beyond, keys))
    # Minima over 2, 4, 8 and more neighbours; at the end over as many as are left.
    width = 1
    while width < WINDOW_GRAMS:
        source = f"_m{width}"
        following = F.slice(source, F.lit(width + 1), F.size(source))
        steps = steps.withColumn(
            f"_m{2 * width}", F.zip_with(source, following, lambda a, b: F.least(a, b))
        ).drop(source)
        width *= 2
    chosen = F.array_distinct(f"_m{width}")
    empty = F.array().cast("array<bigint>")
    return steps.withColumn(out, F.when(F.col("_chars") != "", chosen).otherwise(empty)).drop("_chars", f"_m{width}")


def gram_hashes(fingerprint: str) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(fingerprint, lambda g: F.shiftright(g, 31)))


def likeness(left: str, right: str) -> Column:
    """Share of common hashes among all of two hash sets; 1 for two empty ones."""
    common = F.size(F.array_intersect(left, right))
    all_hashes = F.size(left) + F.size(right) - common
    return F.when(all_hashes == 0, 1.0).otherwise(common / all_hashes)


def fingerprint_text(fingerprint: str) -> Column:
    """A fingerprint as text: ``hash:position`` in page order."""
    return F.array_join(
        F.transform(
            fingerprint,
            lambda g: F.concat_ws(":", F.shiftright(g, 31).cast("string"), position(g).cast("string")),
        ),
        " ",
    )


def with_next_document(docs: DataFrame, key: str) -> tuple[DataFrame, Window]:
    """``docs`` in blocks of neighbouring ids, and the window in which
    ``lead`` gives each document's successor by ``key``; the first document
    follows the last.

    The first document of each block is added to the block before it, marked as
    ``_borrowed``: drop those rows after looking ahead.
    """
    ids = docs.agg(F.min(key), F.max(key), F.count(F.lit(1))).first()
    # Wide enough for as many documents where ids have gaps.
    width = BLOCK_IDS if not ids[2] else max(1, round(BLOCK_IDS * (ids[1] - ids[0] + 1) / ids[2]))
    keyed = docs.withColumn("_block", F.floor(F.col(key) / width))
    blocks = keyed.groupBy("_block").agg(F.min(key).alias("_first"))
    # One row per block of ids.
    order = Window.orderBy("_block")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    borrowed = blocks.select(
        F.coalesce(F.lag("_block").over(order), F.last("_block").over(whole)).alias("_to_block"),
        F.col("_first").alias(key),
    )
    # A single block also borrows its own first document.  One id per block is
    # small enough to send to the texts, which then move only once.
    copies = keyed.join(bounded_broadcast(borrowed), key).withColumn("_block", F.col("_to_block")).drop("_to_block")
    rows = keyed.withColumn("_borrowed", F.lit(False)).unionByName(copies.withColumn("_borrowed", F.lit(True)))
    return rows, Window.partitionBy("_block").orderBy("_borrowed", key)


def position(gram: Column) -> Column:
    return POSITIONS - 1 - gram % POSITIONS


def with_edited_fingerprint(df: DataFrame, out: str) -> DataFrame:
    """``df`` with array column ``out``: the fingerprint of ``kept`` followed by
    ``added``, where ``kept`` is the start of the text that ``grams`` belong to.

    A gram is chosen by windows that reach over 63 grams on either side.  So
    those far enough before the end of ``kept`` are taken over, and only what
    follows is winnowed again, from one window further back.
    """
    reach = WINDOW_GRAMS - 1
    chars = {c: F.regexp_replace(c, r"\s+", "") for c in ("kept", "added")}
    steps = df.withColumns({f"_{c}": text for c, text in chars.items()})
    # Position of the last gram taken over, and where winnowing starts.
    steps = steps.withColumn("_last", F.length("_kept") - GRAM_CHARS - reach)
    steps = steps.withColumn("_start", F.greatest(F.lit(0), F.col("_last") - reach + 1))
    tail = F.concat(F.substr("_kept", F.col("_start") + 1), F.col("_added"))
    steps = with_fingerprint(steps.withColumn("_tail", tail).drop("_kept", "_added"), "_tail", "_again")
    before = F.filter("grams", lambda g: position(g) <= F.col("_last"))
    after = F.filter(F.transform("_again", lambda g: g - F.col("_start")), lambda g: position(g) > F.col("_last"))
    return steps.withColumn(out, F.concat(before, after)).drop("_tail", "_again", "_last", "_start")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it.

    The copy replaces the last quarter of the text (in code points, rounded
    down) by as many from the start of the next document.  Returns ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``; the last two are the likeness to the copy and to the next
    document.  NULL texts count as empty.  A single document follows itself.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows, following = with_next_document(texts, "doc_id")
    own = with_fingerprint(rows, "text", "grams")
    pairs = (
        own.withColumns({f"next_{c}": F.lead(c).over(following) for c in ("text", "grams")})
        .where(~F.col("_borrowed"))
        .withColumn("n_chars", F.length("text"))
    )
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = pairs.withColumns(
        {
            "kept": F.substring("text", F.lit(1), F.col("n_chars") - quarter),
            "added": F.substring("next_text", F.lit(1), quarter),
        }
    ).drop("text", "next_text")
    compared = with_edited_fingerprint(edited, "edited_grams").withColumns(
        {f"_{c}": gram_hashes(c) for c in ("grams", "edited_grams", "next_grams")}
    )
    return compared.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2(F.concat("kept", "added"), 256).alias("edited_sha256"),
        fingerprint_text("grams").alias("fingerprint"),
        fingerprint_text("edited_grams").alias("edited_fingerprint"),
        likeness("_grams", "_edited_grams").alias("near_edited"),
        likeness("_grams", "_next_grams").alias("near_next"),
    )
