"""IPv4 address and CIDR parsing as column expressions.

An address is valid when, after stripping U+0000-U+0020 from both ends, it is
four dot-separated groups of one to three decimal digits, each at most 255
(leading zeros allowed).  Its number is a*2^24 + b*2^16 + c*2^8 + d, a BIGINT,
so addresses at or above 2^31 keep their sign.

Everything here is a built-in Spark expression with ``try_cast``, so it stays
inside whole-stage code generation and never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions.text import strip_ctl

DOTTED_QUAD = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"
CIDR = r"^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)/([0-9]+)\z"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _octets(stripped: Column) -> list[Column]:
    parts = F.split(stripped, r"\.")
    return [F.get(parts, i).try_cast("int") for i in range(4)]


def _range_ok(octets: list[Column]) -> Column:
    ok = octets[0] <= 255
    for o in octets[1:]:
        ok = ok & (o <= 255)
    return ok


def _pack(octets: list[Column]) -> Column:
    return (
        F.shiftleft(octets[0].cast("bigint"), 24)
        + F.shiftleft(octets[1].cast("bigint"), 16)
        + F.shiftleft(octets[2].cast("bigint"), 8)
        + octets[3].cast("bigint")
    )


def ipv4_number(col: Column | str) -> Column:
    """BIGINT number of a valid address, NULL for anything else."""
    s = strip_ctl(_col(col))
    o = _octets(s)
    return F.when(s.rlike(DOTTED_QUAD) & _range_ok(o), _pack(o))


def ipv4_canonical(col: Column | str) -> Column:
    """Dotted form without leading zeros of a valid address, else NULL."""
    s = strip_ctl(_col(col))
    o = _octets(s)
    return F.when(
        s.rlike(DOTTED_QUAD) & _range_ok(o),
        F.concat_ws(".", *[x.cast("string") for x in o]),
    )


def ipv4_kind(col: Column | str) -> Column:
    """First matching class of an address text: null, blank, ipv6, malformed,
    out_of_range or ok."""
    c = _col(col)
    s = strip_ctl(c)
    o = _octets(s)
    return (
        F.when(c.isNull(), "null")
        .when(s == "", "blank")
        .when(s.contains(":"), "ipv6")
        .when(~s.rlike(DOTTED_QUAD), "malformed")
        .when(~_range_ok(o), "out_of_range")
        .otherwise("ok")
    )


def buyer_address(col: Column | str) -> Column:
    """One text per buyer: the canonical form of a valid address, otherwise the
    stripped text; NULL stays NULL."""
    s = strip_ctl(_col(col))
    return F.coalesce(ipv4_canonical(s), s)


def ipv4_text(number: Column | str) -> Column:
    """Dotted form of an address number."""
    n = _col(number)
    return F.concat_ws(".", *[F.shiftright(n, shift).bitwiseAND(255).cast("string") for shift in (24, 16, 8, 0)])


def _parts_number(parts: Column) -> tuple[Column, Column]:
    """``(in_range, number)`` of a four-element array of octet texts."""
    octets = [F.get(parts, i).try_cast("int") for i in range(4)]
    return _range_ok(octets), _pack(octets)


def with_ipv4_number(df: DataFrame, ip: str, out: str) -> DataFrame:
    """``df`` with column ``out``: the number of the valid address in column
    ``ip`` (as :func:`ipv4_number`), NULL for anything else.

    The stripped text and its octets are staged as their own columns, so the
    strip and split run once per row; the optimizer keeps a projection that
    is read several times instead of repeating it.  The number comes out of a
    one-element ``explode``: a later filter on it then tests the finished number,
    where it would otherwise repeat the strip and split for every octet.
    """
    staged = df.withColumn("_ip_text", strip_ctl(F.col(ip)))
    staged = staged.withColumn(
        "_ip_parts", F.when(F.col("_ip_text").rlike(DOTTED_QUAD), F.split("_ip_text", r"\."))
    )
    ok, number = _parts_number(F.col("_ip_parts"))
    return staged.withColumn(out, F.explode(F.array(F.when(ok, number)))).drop("_ip_text", "_ip_parts")


def with_cidr_range(df: DataFrame, network: str) -> DataFrame:
    """``df`` with ``_well_formed``, ``lo`` and ``hi`` of the CIDR text
    ``a.b.c.d/len`` in column ``network``.

    ``lo`` is the number of the written address (not masked) and ``hi`` is
    ``lo + 2^(32-len)``, exclusive, in 64-bit arithmetic so a /0 block is 2^32
    wide.  Both are NULL unless the text is four parts in 0-255 and a length
    in 0-32.  The text is split once.
    """
    staged = df.withColumn(
        "_net_parts", F.when(F.col(network).rlike(CIDR), F.split(network, r"[./]"))
    )
    parts = F.col("_net_parts")
    octets = [F.get(parts, i).try_cast("int") for i in range(4)]
    length = F.get(parts, 4).try_cast("int")
    ok = F.coalesce(_range_ok(octets) & (length <= 32), F.lit(False))
    staged = staged.withColumn("_well_formed", ok)
    width = F.pow(F.lit(2.0), F.lit(32) - length).cast("bigint")
    lo = F.when(F.col("_well_formed"), _pack(octets))
    staged = staged.withColumn("lo", lo)
    return staged.withColumn("hi", F.col("lo") + width).drop("_net_parts")
