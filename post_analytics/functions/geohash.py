"""Standard base-32 geohash with Spark built-in expressions.

A geohash of length ``n`` holds ``5n`` bits: longitude gets ``ceil(5n/2)`` of
them over [-180, 180] and latitude ``floor(5n/2)`` over [-90, 90]. Bits are
interleaved starting with longitude, most significant first, and every five
bits become one character of the alphabet below.

Encoding is done in two steps so that heavy work happens on a ``long``:

* :func:`with_cell_code` adds the interleaved bit code of each point's cell
  (null for null, NaN or out-of-range points);
* :func:`code_to_geohash` turns a code into text, once per cell after
  grouping rather than once per row.

Cell indexes are computed arithmetically and then corrected against the exact
cell edges, so the result equals repeated bisection: a point on an edge
belongs to the cell north or east of it, and latitude 90 / longitude 180 fall
in the outermost cells.

The bit arithmetic is staged over several projections, each reading the
previous step's column. Written as one nested expression it would repeat
every intermediate value and grow past the JVM's method size limit; Catalyst
keeps such projections apart and whole-stage codegen still fuses them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash base-32 alphabet, in code order (no a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

MAX_LENGTH = 12

# Spreading a 30-bit integer onto the even bit positions of a long.
_SPREAD = [
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
]

# Gathering the even bit positions of a long back into an integer.
_COMPACT = [
    (1, 0x3333333333333333),
    (2, 0x0F0F0F0F0F0F0F0F),
    (4, 0x00FF00FF00FF00FF),
    (8, 0x0000FFFF0000FFFF),
    (16, 0x00000000FFFFFFFF),
]

_EVEN_BITS = 0x5555555555555555


def check_length(n: int) -> int:
    """Return ``n`` if it is a valid geohash length (1 to 12), else raise ``ValueError``."""
    if not isinstance(n, int) or isinstance(n, bool) or not 1 <= n <= MAX_LENGTH:
        raise ValueError(f"geohash length must be an integer from 1 to {MAX_LENGTH}, got {n!r}")
    return n


def bit_counts(n: int) -> tuple[int, int]:
    """(longitude bits, latitude bits) of a geohash of length ``n``."""
    total = 5 * n
    return (total + 1) // 2, total // 2


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _tmp(name: str) -> str:
    return f"__geohash_{name}"


def _estimate(v: Column, lo: float, span: float, bits: int) -> Column:
    w = span / (1 << bits)
    return F.least(F.floor((v - F.lit(lo)) / F.lit(w)).cast("long"), F.lit((1 << bits) - 1))


def _exact_index(v: Column, q0: Column, lo: float, span: float, bits: int) -> Column:
    """Correct the estimate ``q0`` so that ``lo + q*w <= v < lo + (q+1)*w``.

    ``lo + q * w`` is exact in double precision for every q, so these are
    comparisons against exact cell edges.
    """
    w = span / (1 << bits)
    top = (1 << bits) - 1
    return (
        F.when(v < F.lit(lo) + q0 * F.lit(w), q0 - 1)
        .when((q0 < top) & (v >= F.lit(lo) + (q0 + 1) * F.lit(w)), q0 + 1)
        .otherwise(q0)
    )


def _valid_point(lat: Column, lon: Column) -> Column:
    # NaN compares greater than every number in Spark, so the upper bounds
    # reject it; null propagates to null.
    return lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def with_cell_code(df: DataFrame, lat: Column | str, lon: Column | str, n: int, out: str = "cell") -> DataFrame:
    """Add ``out``: the interleaved ``5n``-bit code of the length-``n`` cell of each point.

    Null when either coordinate is null or NaN, or out of range.
    """
    n = check_length(n)
    lon_bits, lat_bits = bit_counts(n)
    x, y, vx, vy, ok = (_tmp(s) for s in ("x", "y", "vx", "vy", "ok"))
    # Points out of range become null before any arithmetic, which they would overflow.
    inside = _valid_point(_col(lat), _col(lon))
    staged = df.withColumns({vx: F.when(inside, _col(lon)), vy: F.when(inside, _col(lat))})
    staged = staged.withColumns(
        {
            ok: F.col(vx).isNotNull(),
            x: _estimate(F.col(vx), -180.0, 360.0, lon_bits),
            y: _estimate(F.col(vy), -90.0, 180.0, lat_bits),
        }
    )
    staged = staged.withColumns(
        {
            x: _exact_index(F.col(vx), F.col(x), -180.0, 360.0, lon_bits),
            y: _exact_index(F.col(vy), F.col(y), -90.0, 180.0, lat_bits),
        }
    )
    for shift, mask in _SPREAD:
        staged = staged.withColumns(
            {c: F.col(c).bitwiseOR(F.shiftleft(F.col(c), shift)).bitwiseAND(F.lit(mask)) for c in (x, y)}
        )
    if lon_bits == lat_bits:
        code = F.shiftleft(F.col(x), 1).bitwiseOR(F.col(y))
    else:
        code = F.col(x).bitwiseOR(F.shiftleft(F.col(y), 1))
    return staged.withColumn(out, F.when(F.col(ok), code)).drop(x, y, vx, vy, ok)


def _aligned_chars(aligned: Column) -> list[Column]:
    alphabet = F.array(*[F.lit(c) for c in GEOHASH_ALPHABET])
    return [
        F.element_at(alphabet, F.shiftright(aligned, 5 * (MAX_LENGTH - 1 - i)).bitwiseAND(F.lit(31)).cast("int") + 1)
        for i in range(MAX_LENGTH)
    ]


def code_to_geohash(code: Column | str, n: int | Column) -> Column:
    """Geohash text of a cell code. ``n`` is a length or a column of lengths.

    Pass ``code`` as a column reference: it is read once per character.
    """
    code = _col(code)
    if isinstance(n, int):
        n = check_length(n)
        aligned = F.shiftleft(code, 5 * (MAX_LENGTH - n))
        text = F.concat(*_aligned_chars(aligned)[:n])
    else:
        aligned = code * F.pow(F.lit(2.0), (F.lit(MAX_LENGTH) - n) * 5).cast("long")
        text = F.concat(*_aligned_chars(aligned)).substr(F.lit(1), n)
    # Guard explicitly: element_at over a literal array does not reliably
    # return null for a null computed index.
    return F.when(code.isNotNull(), text)


def with_geohash(df: DataFrame, lat: Column | str, lon: Column | str, n: int, out: str = "geohash") -> DataFrame:
    """Add the length-``n`` geohash of each point (null for null, NaN or out-of-range points)."""
    code = _tmp("code")
    return with_cell_code(df, lat, lon, n, code).withColumn(out, code_to_geohash(code, n)).drop(code)


def geohash_to_code(gh: Column | str) -> Column:
    """Cell code of a geohash string (null for text that is not a geohash)."""
    gh = _col(gh)
    digits = F.transform(F.split(gh, ""), lambda c: F.instr(F.lit(GEOHASH_ALPHABET), c) - 1)
    code = F.aggregate(digits, F.lit(0).cast("long"), lambda acc, d: acc * 32 + d)
    return F.when(gh.rlike(r"^[0-9b-hjkmnp-z]{1,12}$"), code)


def with_box(df: DataFrame, code: str, n: int | Column | str, out: str = "box") -> DataFrame:
    """Add ``struct(west, south, east, north)``, the box of each cell code.

    ``n`` is the geohash length: an integer, or a column for mixed lengths.
    """
    if isinstance(n, int):
        length = F.lit(check_length(n))
    else:
        length = _col(n)
    x, y, nb = (_tmp(s) for s in ("bx", "by", "nb"))
    staged = df.withColumn(nb, length * 5)
    even = (F.col(nb) % 2) == 0
    staged = staged.withColumns(
        {
            x: F.when(even, F.shiftright(F.col(code), 1)).otherwise(F.col(code)).bitwiseAND(F.lit(_EVEN_BITS)),
            y: F.when(even, F.col(code)).otherwise(F.shiftright(F.col(code), 1)).bitwiseAND(F.lit(_EVEN_BITS)),
        }
    )
    for shift, mask in _COMPACT:
        staged = staged.withColumns(
            {c: F.col(c).bitwiseOR(F.shiftright(F.col(c), shift)).bitwiseAND(F.lit(mask)) for c in (x, y)}
        )
    w_lon = F.lit(360.0) / F.pow(F.lit(2.0), F.ceil(F.col(nb) / 2))
    w_lat = F.lit(180.0) / F.pow(F.lit(2.0), F.floor(F.col(nb) / 2))
    box = F.struct(
        (F.lit(-180.0) + F.col(x) * w_lon).alias("west"),
        (F.lit(-90.0) + F.col(y) * w_lat).alias("south"),
        (F.lit(-180.0) + (F.col(x) + 1) * w_lon).alias("east"),
        (F.lit(-90.0) + (F.col(y) + 1) * w_lat).alias("north"),
    )
    return staged.withColumn(out, F.when(F.col(code).isNotNull(), box)).drop(x, y, nb)


def with_geohash_box(df: DataFrame, gh: str, out: str = "box") -> DataFrame:
    """Add the bounding box a geohash string decodes to (null if not a geohash)."""
    code, length = _tmp("dcode"), _tmp("dlen")
    staged = df.withColumns({code: geohash_to_code(gh), length: F.length(F.col(gh))})
    return with_box(staged, code, length, out).drop(code, length)


def box_ring(box: Column | str, counter_clockwise: bool = False) -> Column:
    """Closed ring of [longitude, latitude] points.

    By default NW, NE, SE, SW, NW (clockwise). ``counter_clockwise`` gives
    NW, SW, SE, NE, NW, the exterior-ring orientation RFC 7946 recommends.
    """
    box = _col(box)
    west, south, east, north = (box[f] for f in ("west", "south", "east", "north"))
    corners = [(west, north), (east, north), (east, south), (west, south)]
    if counter_clockwise:
        corners = [corners[0]] + corners[:0:-1]
    return F.array(*[F.array(x, y) for x, y in corners + corners[:1]])
