"""Order MinHash fingerprints, whose likeness falls with the edit distance between two texts.

Each slot of a fingerprint puts the text's k-mers, numbered by occurrence, in a random order, takes
the first few, and hashes them in the order in which the text has them (Marçais et al.,
"Locality-Sensitive Hashing for the Edit Distance", 2019). Two texts agree in a slot only if they
share those k-mers, as often and in the same order. Plain MinHash sees neither count nor order.

The k-mers are hashed onto a circle, and each slot reads the circle from another origin. That gives
every slot a uniformly random order for the price of one sort. Only built-in functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.llm.documents import sanitize_text

SLOT_DIGITS = 8

# A k-mer is one non-negative number, which sorts quickly: 32 bits of hash above its position.
_POSITION_BITS = 31
_POSITION_MASK = 2**_POSITION_BITS - 1
_HASH_MASK = 2**63 - 1 - _POSITION_MASK


@dataclass(frozen=True)
class OrderMinHash:
    """``slots`` hashes of ``tuple_size`` k-mers, each of ``k`` matches of the ``symbol`` pattern.

    The symbols are words by default; ``(?s).`` makes them characters.
    """

    k: int = 2
    tuple_size: int = 2
    slots: int = 64
    symbol: str = r"\S+"

    def fingerprint(
        self, frame: DataFrame, text: str = "text", into: str = "fingerprint"
    ) -> DataFrame:
        """Add the fingerprint of each whole text, as hexadecimal digits. Nothing is shuffled.

        A text of fewer than ``k`` symbols is one k-mer, so null and blank texts all look alike.
        """
        # An array that a lambda indexes has to be a column, or it is computed for every element.
        steps = {
            "grouped": F.sort_array(self._kmers(F.col("symbols"))),
            "circle": F.sort_array(_number_occurrences(F.col("grouped"))),
            "signature": self._signature(F.col("circle")),
        }
        passed_on = [name for name in frame.columns if name.lower() != into.lower()]
        row = F.struct(*[F.col(f"`{name.replace('`', '``')}`") for name in passed_on])
        symbols = F.regexp_extract_all(sanitize_text(text), F.lit(self.symbol), 0)
        rows = frame.select(row.alias("row"), symbols.alias("symbols"))
        for name, step in steps.items():
            rows = rows.select("row", step.alias(name))
        return rows.select("row.*", F.col("signature").alias(into))

    def likeness(self, a: Column | str, b: Column | str) -> Column:
        """The share of slots in which two fingerprints agree, from 0 to 1."""
        a, b = (
            F.regexp_extract_all(side, F.lit(f".{{{SLOT_DIGITS}}}"), 0)
            for side in (a, b)
        )
        return (
            F.size(F.array_remove(F.zip_with(a, b, lambda x, y: x == y), False))
            / self.slots
        )

    def _kmers(self, symbols: Column) -> Column:
        def kmer(position: Column) -> Column:
            content = F.xxhash64(
                *[F.get(symbols, position + step) for step in range(self.k)]
            )
            return content.bitwiseAND(_HASH_MASK) + position

        last = F.greatest(F.size(symbols) - self.k, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), kmer)

    def _signature(self, circle: Column) -> Column:
        size = F.size(circle)

        def slot(first: Column) -> Column:
            places = F.sequence(
                first, first + F.least(size, F.lit(self.tuple_size)) - 1
            )
            chosen = F.transform(
                places, lambda place: _to_position_sort_key(circle[place % size])
            )
            in_text_order = F.transform(F.sort_array(chosen), lambda kmer: kmer % 2**32)
            digits = F.hex(
                F.shiftrightunsigned(F.xxhash64(in_text_order), 64 - 4 * SLOT_DIGITS)
            )
            return F.lpad(digits, SLOT_DIGITS, "0")

        origins = F.lit([number * 2**63 // self.slots for number in range(self.slots)])
        firsts = F.transform(origins, lambda origin: count_up_to(circle, origin - 1))
        return F.lower(F.array_join(F.transform(firsts, slot), ""))


def count_up_to(ascending: Column, value: Column) -> Column:
    """How many elements of a sorted array are at most ``value``, by binary search."""

    def advance(passed: Column, bit: Column) -> Column:
        further = passed + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(ascending, further - 1) <= value, further).otherwise(passed)

    highest_bit = F.log2(F.size(ascending) + 1).cast("int")
    return F.aggregate(F.sequence(highest_bit, F.lit(0), F.lit(-1)), F.lit(0), advance)


def _number_occurrences(grouped: Column) -> Column:
    """Hash each of the sorted k-mers anew, with the number of equal ones before it."""

    def numbered(kmer: Column, place: Column) -> Column:
        content = kmer.bitwiseAND(_HASH_MASK)
        is_repeat = F.get(grouped, place - 1) >= content
        earlier = F.when(
            is_repeat, place - count_up_to(grouped, content - 1)
        ).otherwise(0)
        return F.xxhash64(content, earlier).bitwiseAND(_HASH_MASK) + kmer.bitwiseAND(
            _POSITION_MASK
        )

    return F.transform(grouped, numbered)


def _to_position_sort_key(kmer: Column) -> Column:
    return F.shiftleft(kmer.bitwiseAND(_POSITION_MASK), 32) + F.shiftright(
        kmer, _POSITION_BITS
    )
