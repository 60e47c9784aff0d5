"""Fingerprints of documents as Merkle trees, which tell whether two texts are equal and where they differ.

A text's lines are its paragraphs, ``SECTION_PARAGRAPHS`` of which make a section.  A paragraph is hashed from the
hashes of its pieces, a section from its paragraphs, and the root from the sections.  Where a piece ends depends on the
text around it, not on its distance from the start, so an insertion changes only the pieces that it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each number splits the 256 byte values into two halves.
SPLITS = (157, 107, 53, 199, 83)


def _alike(back: int, split: int) -> str:
    half = "".join(f"\\x{b:02x}" for b in range(256) if b * split >> 5 & 1)
    return f"(?<=(?:[{half}].{{11}}[{half}]|[^{half}].{{11}}[^{half}]).{{{back}}})"


#: A piece of UTF-8 bytes ends where each of the last five bytes is in the same half, by its own split, as the byte twelve
#: before it.  Twelve is a multiple of every character's length, so letters meet letters in any script.  A piece has 16 to
#: 128 bytes, about 30 on average.
PIECE = f"(?s).{{16,128}}?{''.join(_alike(i, s) for i, s in enumerate(SPLITS))}|.{{1,128}}"
SECTION_PARAGRAPHS = 16
#: Hexadecimal digits kept of the root and of each piece in a fingerprint.
ROOT_DIGITS, PIECE_DIGITS = 32, 6


def _joint_hash(hashes: Column) -> Column:
    return F.sha2(F.array_join(hashes, ""), 256)


def with_tree(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Adds the struct ``name`` (root, sections, paragraphs, pieces) for the column ``text``; null counts as empty.

    ``pieces`` holds a list for each paragraph.  Line breaks separate paragraphs, so texts that differ only in them
    have different trees.
    """
    one_character_a_byte = F.decode(F.coalesce(text, F.lit("")).cast("binary"), "ISO-8859-1")
    paragraphs = F.split(one_character_a_byte, "\n", -1)
    pieces = F.transform(paragraphs, lambda p: F.transform(F.regexp_extract_all(p, F.lit(PIECE), 0), lambda x: F.sha2(x, 256)))
    sections = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(f"{name}.paragraphs") - 1) / SECTION_PARAGRAPHS).cast("int")),
        lambda i: _joint_hash(F.slice(f"{name}.paragraphs", i * SECTION_PARAGRAPHS + 1, SECTION_PARAGRAPHS)))
    return (
        docs.withColumn(name, F.struct(pieces.alias("pieces")))
        .withColumn(name, F.struct(F.transform(f"{name}.pieces", _joint_hash).alias("paragraphs"), f"{name}.pieces"))
        .withColumn(name, F.struct(sections.alias("sections"), f"{name}.paragraphs", f"{name}.pieces"))
        .withColumn(name, F.struct(_joint_hash(F.col(f"{name}.sections")).alias("root"), f"{name}.sections", f"{name}.paragraphs", f"{name}.pieces"))
    )


def changed_paragraphs(a: str, b: str) -> Column:
    """Numbers (from 1) of the paragraphs in which the trees in columns ``a`` and ``b`` differ; none for equal roots.

    Only sections whose hashes differ are looked into.  Paragraphs that one text has beyond the other's end differ.
    """
    differs = lambda level, i: ~F.try_element_at(f"{a}.{level}", i).eqNullSafe(F.try_element_at(f"{b}.{level}", i))
    longest = lambda level: F.greatest(F.size(f"{a}.{level}"), F.size(f"{b}.{level}"))
    sections = F.filter(F.sequence(F.lit(1), longest("sections")), lambda i: differs("sections", i))
    inside = F.flatten(F.transform(sections, lambda i: F.sequence((i - 1) * SECTION_PARAGRAPHS + 1, F.least(i * SECTION_PARAGRAPHS, longest("paragraphs")))))
    return F.when(F.col(f"{a}.root") == F.col(f"{b}.root"), F.array().cast("array<int>")).otherwise(F.filter(inside, lambda i: differs("paragraphs", i)))


def fingerprint(tree: str) -> Column:
    """A tree as text: the root, then the start of each piece's hash, in order."""
    starts = F.transform(F.flatten(f"{tree}.pieces"), lambda x: F.left(x, F.lit(PIECE_DIGITS)))
    return F.concat(F.left(f"{tree}.root", F.lit(ROOT_DIGITS)), F.array_join(starts, ""))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share (0 to 1) of distinct pieces that two fingerprints have in common; 1 only for equal roots.

    The share is of the text with more pieces.  An empty text is like nothing but another empty text.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    pieces = lambda x: F.array_distinct(F.regexp_extract_all(F.substring(x, F.lit(ROOT_DIGITS + 1), F.length(x)), F.lit(f".{{{PIECE_DIGITS}}}"), 0))
    common = F.size(F.array_intersect(pieces(a), pieces(b))) / F.greatest(F.size(pieces(a)), F.size(pieces(b)), F.lit(1))
    return F.when(F.left(a, F.lit(ROOT_DIGITS)) == F.left(b, F.lit(ROOT_DIGITS)), 1.0).otherwise(F.least(common, F.lit(0.9999)))
