"""Fingerprints of texts: a Merkle tree over paragraphs and sections, DataFrame functions only.

A text is cut after every line break and punctuation mark, and long stretches
without one every so many characters.  These paragraphs are the leaves.  A section
ends with a paragraph whose digest says so, about every fourth, so a change moves
no borders beyond its own section.  The root is the digest of all sections.

Equal roots mean equal texts.  Where roots differ, sections and then paragraphs
that differ show where the texts part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that end no paragraph, in ASCII and beyond; a pattern with both in one class takes six times as long.
_PLAIN = r"[\x00-\x7f&&[^\n.!?;:,|]]|[^\x00-\x7f、。！-？]"
#: A paragraph: characters up to a mark or line break, with it and one blank after it; at most 62 characters.
PARAGRAPH = rf"(?s)(?:{_PLAIN}){{1,60}}+.?+[ \n]?+|."
#: A leaf is 32 hexadecimal digits of a digest, two digits for its length, and a blank.  A section is
#: leaves up to one whose digest ends in 0, 4, 8 or c, or 64 of them.
_SECTION = r"(?:\w{31}[^048c]\d\d ){0,63}\w{34} "


def text_tree(text: Column) -> Column:
    """The tree of ``text``: ``root`` and the ``sections``, each with its ``digest`` and ``leaves`` as text.

    A null text has the tree of an empty one, which has no sections.
    """
    def leaf(paragraph: Column) -> Column:
        return F.concat(F.substring(F.sha2(paragraph, 256), 1, 32), F.lpad(F.char_length(paragraph).cast("string"), 2, "0"), F.lit(" "))

    whole = F.coalesce(text.cast("string"), F.lit(""))
    leaves = F.array_join(F.transform(F.regexp_extract_all(whole, F.lit(PARAGRAPH), F.lit(0)), leaf), "")
    sections = F.transform(F.regexp_extract_all(leaves, F.lit(_SECTION), F.lit(0)),
                           lambda s: F.struct(F.sha2(s, 256).alias("digest"), s.alias("leaves")))
    return F.transform(F.array(sections), lambda found: F.struct(
        F.sha2(F.array_join(found["digest"], ""), 256).alias("root"), found.alias("sections")))[0]


def _leaves(sections: Column) -> Column:
    return F.filter(F.split(F.array_join(sections["leaves"], ""), " "), lambda leaf: leaf != "")


def _characters(leaves: Column) -> Column:
    return F.aggregate(leaves, F.lit(0).cast("long"), lambda total, leaf: total + F.substring(leaf, 33, 2).cast("long"))


def likeness(tree: Column, other: Column) -> Column:
    """The share of both trees' characters that lies in paragraphs they have in common, from 0 to 1.

    A paragraph that a text repeats counts once.  Two empty texts are alike.
    """
    own, others = F.array_distinct(_leaves(tree["sections"])), F.array_distinct(_leaves(other["sections"]))
    common = 2 * _characters(F.array_intersect(own, others))
    return F.when(tree["root"] == other["root"], 1.0).otherwise(
        F.coalesce(F.try_divide(common, _characters(own) + _characters(others)), F.lit(0.0)))


def _equal_head(items: Column, others: Column) -> Column:
    """How many items two arrays share before the first that differs."""
    same = F.zip_with(items, others, lambda a, b: F.coalesce(a == b, F.lit(False)))
    at = F.array_position(same, F.lit(False))
    return F.when(at == 0, F.size(same)).otherwise(at - 1).cast("int")


def _shared_start(sections: Column, others: Column, reverse: bool = False) -> Column:
    """Characters before the first paragraph that differs, found within the first section that does."""
    def in_order(items: Column) -> Column:
        return F.reverse(items) if reverse else items

    sections, others = in_order(sections), in_order(others)
    equal = _equal_head(sections["digest"], others["digest"])
    own, other = [in_order(_leaves(F.slice(s, equal + 1, F.lit(1)))) for s in (sections, others)]
    return _characters(_leaves(F.slice(sections, F.lit(1), equal))) + _characters(F.slice(own, F.lit(1), _equal_head(own, other)))


def edited_span(tree: Column, other: Column) -> Column:
    """Where the text of ``tree`` differs from the other: from ``start`` up to ``end``, in characters.

    Null for equal texts.  The span holds whole paragraphs; it is empty where the
    other text only has something more.
    """
    length = _characters(_leaves(tree["sections"]))
    start = _shared_start(tree["sections"], other["sections"])
    end = F.greatest(start, length - _shared_start(tree["sections"], other["sections"], reverse=True))
    return F.when(tree["root"] != other["root"], F.struct(start.alias("start"), end.alias("end")))
