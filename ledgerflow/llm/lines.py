"""Removing lines that repeat an earlier one, but for one character or word at most, in the same or another text.

Two lines are near if one becomes the other by replacing, adding or removing one character, or
one word if both have ``MIN_WORDS``.  Near lines agree in their first or second half, and then
outside one short block.  Only lines that share such parts with others emit the variants of
their block, in which a character, word or gap has become a mark.  Near blocks have a variant
in common.  Until then only hashes are passed on; the texts of lines with a common variant are
compared at the end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.rows import columns_of
from ledgerflow.session import checkpointed

#: Shorter lines have no near ones, only equal ones: headings, list items and the like often differ by a character.
MIN_CHARS = 20
#: Lines with fewer words, as parted by spaces, say something else if one word differs.
MIN_WORDS = 10
#: Characters, or words, in a block at least; long lines have longer ones, so that they do not have too many.
BLOCK, WORD_BLOCK = 32, 8
#: Steps in which the lengths of half lines grow, in characters and words.
STEP, WORD_STEP = 8, 4
#: So many line ids at most are broadcast; more are joined by shuffling the lines.
BROADCAST = 4_000_000
MARK = "\x00"


def has_text(text: Column) -> Column:
    """Whether there is any character but white space."""
    return text.rlike(r"(?U)\S")


def _words(line: Column) -> Column:
    return F.split(line, " ", -1)


def _halves(line: Column, n_words: Column) -> Column:
    """Hashes of a line's beginning and end, about half of it each.

    Lines with enough words are halved by words.  A character changes one word, or parts or joins
    two, so this serves both kinds of near lines.  Lines with few words are halved by characters;
    those in between in both ways, as near lines can have one word more or less.
    """
    none = F.array().cast("array<bigint>")
    by_words = _ends(n_words, WORD_STEP, lambda n: F.call_function("substring_index", line, F.lit(" "), n), lambda n: F.call_function("substring_index", line, F.lit(" "), -n))
    by_characters = _ends(F.char_length(line), STEP, lambda n: F.left(line, n), lambda n: F.right(line, n))
    return F.concat(F.when(n_words >= MIN_WORDS, by_words).otherwise(none), F.when(n_words <= MIN_WORDS, by_characters).otherwise(none))


def _ends(length: Column, step: int, first: Callable[[Column], Column], last: Callable[[Column], Column]) -> Column:
    """The parts have lengths in steps, so that lines which differ in one place mostly have parts of
    the same lengths; where not, the line gets those of a shorter one too.
    """

    def parts(n: Column) -> tuple[Column, Column]:
        head = (F.floor(n / (2 * step)) * step).cast("int")
        tail = (F.floor((n - head) / step) * step).cast("int")
        return F.xxhash64(F.lit("head"), first(head)), F.xxhash64(F.lit("tail"), last(tail))

    return F.array_distinct(F.array(*parts(length), *parts(length - 1)))


def _blocks(line: Column, length: Column, cut: Callable[..., Column], least: int) -> Column:
    """Each block of a line: a hash of all around it, its start and length, and whether it ``lost`` a place.

    ``line`` is a string of characters or an array of words, and ``cut`` takes a part of it.
    Blocks overlap by one place, so that any two neighbours are in one.  Each comes as it is, and
    as if a longer line had lost a place there.
    """

    def of_length(lost: int) -> Column:
        whole = length + lost
        size = F.greatest(F.lit(least), F.ceil(F.sqrt(whole)).cast("int"))

        def block(before: Column) -> Column:
            places = size + 1 - lost
            around = F.xxhash64(whole, before, cut(line, F.lit(1), before), cut(line, before + 1 + places, whole))
            return F.struct(around.alias("around"), (before + 1).alias("start"), places.alias("places"), F.lit(lost == 1).alias("lost"))

        return F.transform(F.sequence(F.lit(0), whole - 1, size), block)

    return F.concat(of_length(0), of_length(1))


def _marked(around: Column, block: Column, length: Column, cut: Callable[..., Column], skipped: int) -> Column:
    """Hashes of a block with each place (``skipped`` is 1) or each gap (0) turned into a mark."""

    def variant(place: Column) -> Column:
        return F.xxhash64(around, cut(block, F.lit(1), place - 1), F.lit(MARK), cut(block, place + skipped, length))

    last = length + 1 - skipped
    return F.when(last < 1, F.array().cast("array<bigint>")).otherwise(F.transform(F.sequence(F.lit(1), last), variant))


def _variants(around: Column, block: Column, length: Column, cut: Callable[..., Column], lost: Column) -> Column:
    """Places become marks, or gaps where a longer line has a place more."""
    return F.when(lost, _marked(around, block, length, cut, 0)).otherwise(_marked(around, block, length, cut, 1))


def _space_variants(around: Column, words: Column, lost: Column) -> Column:
    """Variants that two lines share if a space in one is another character, or none, in the other.

    The line with a word more turns its spaces into marks, the other its characters and gaps.
    """
    kind = F.xxhash64(around, F.lit("space"))
    text = F.array_join(words, " ")

    def space(place: Column) -> Column:
        return F.xxhash64(kind, F.array_join(F.slice(words, F.lit(1), place), " "), F.lit(MARK), F.array_join(F.slice(words, place + 1, F.size(words)), " "))

    spaces = F.when(F.size(words) < 2, F.array().cast("array<bigint>")).otherwise(F.transform(F.sequence(F.lit(1), F.size(words) - 1), space))
    characters = F.concat(*(_marked(kind, text, F.char_length(text), F.substring, skipped) for skipped in (0, 1)))
    return F.when(lost, characters).otherwise(spaces)


def _one_word_apart(a: Column, b: Column) -> Column:
    """Whether two arrays are equal but for one word at most, by what follows the first difference."""
    place = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")

    def after(words: Column, skipped: int) -> Column:
        return F.slice(words, place + skipped, F.size(words))

    same = (after(a, 1) == after(b, 1)) | (after(a, 0) == after(b, 1)) | (after(a, 1) == after(b, 0))
    return F.when(place == 0, True).otherwise(same)


def _one_character_apart(a: Column, b: Column) -> Column:
    return F.levenshtein(a, b, 1) >= 0


def _pairs(lines: DataFrame, length: Callable[[Column], Column], cut: Callable[..., Column], least: int) -> DataFrame:
    """Each of ``lines`` with the first of those that share a variant with it, as ``line_id`` and ``first_id``.

    The column ``parts`` holds a line's characters or words.
    """
    parts, block = F.col("parts"), F.col("block")
    blocks = checkpointed(lines.select("line_id", F.inline(_blocks(parts, length(parts), cut, least))))
    groups = blocks.groupBy("around").agg(F.min("line_id").alias("a"), F.max("line_id").alias("b"), F.min("lost").alias("all_lost"), F.max("lost").alias("mixed"))
    shared = groups.where("a != b and not all_lost").select("around", "mixed")
    wanted = blocks.join(shared, "around").groupBy("line_id").agg(F.collect_list(F.struct("around", "start", "places", "lost", "mixed")).alias("wanted"))
    pieces = F.transform("wanted", lambda w: F.struct(w["around"].alias("around"), w["lost"].alias("lost"), w["mixed"].alias("mixed"), cut(parts, w["start"], w["places"]).alias("block")))
    cuts = lines.join(wanted, "line_id").select("line_id", "place", F.inline(pieces))
    variants = _variants(F.col("around"), block, length(block), cut, F.col("lost"))
    if cut is F.slice:
        spaces = F.when(F.col("mixed"), _space_variants(F.col("around"), block, F.col("lost")))
        variants = F.concat(variants, F.coalesce(spaces, F.array().cast("array<bigint>")))
    found = checkpointed(cuts.select("line_id", "place", F.explode(variants).alias("variant")))
    first = found.groupBy("variant").agg(F.min(F.struct("place", "line_id")).alias("first"))
    return found.join(first, "variant").where("place > first.place").select("line_id", F.col("first.line_id").alias("first_id")).distinct()


def near_lines(lines: DataFrame) -> DataFrame:
    """The ``line_id`` of each text that has an earlier near line.

    ``lines`` has texts in ``line``, a ``line_id`` that equal ones share, and a ``place`` that
    orders them.
    """
    line, n_words = F.col("line"), F.col("n_words")
    counted = lines.withColumn("n_words", F.char_length("line") - F.char_length(F.replace("line", F.lit(" "))) + 1)
    halves = checkpointed(counted.select("line_id", F.explode(_halves(line, n_words)).alias("half")))
    shared = halves.groupBy("half").agg(F.min("line_id").alias("a"), F.max("line_id").alias("b")).where("a != b").select("half")
    candidates = checkpointed(halves.join(shared, "half").select("line_id").distinct())
    if candidates.count() <= BROADCAST:
        candidates = F.broadcast(candidates)
    earliest = lines.join(candidates, "line_id").groupBy("line_id").agg(F.min(F.struct("place", "line")).alias("first"))
    earliest = checkpointed(earliest.select("line_id", "first.*"))
    few, many = earliest.where(F.size(_words(line)) <= MIN_WORDS), earliest.where(F.size(_words(line)) >= MIN_WORDS)
    by_character = _pairs(few.select("line_id", "place", line.alias("parts")), F.char_length, F.substring, BLOCK)
    by_word = _pairs(many.select("line_id", "place", _words(line).alias("parts")), F.size, F.slice, WORD_BLOCK)
    texts = earliest.select("line_id", "line")
    both = by_character.union(by_word).distinct().join(texts, "line_id").join(texts.toDF("first_id", "first_line"), "first_id")
    both = both.select("line_id", "line", "first_line", _words(line).alias("words"), _words(F.col("first_line")).alias("first_words"))
    enough = F.least(F.size("words"), F.size("first_words")) >= MIN_WORDS
    near = _one_character_apart(line, F.col("first_line")) | (enough & _one_word_apart(F.col("words"), F.col("first_words")))
    return both.where(near).select("line_id").distinct()


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without the lines that are equal or near to an earlier one.

    Returns ``doc``, a struct of all columns of ``docs`` with the shorter text, and ``n_lines``
    and ``n_removed``, the lines that the text had and lost.  Lines are parted by line feeds.
    They come in the order of the ids, then of a hash of the text, then of their place in it.
    Lines with fewer than ``min_chars`` characters go only if they equal an earlier one, and
    blank lines stay.  Rows that agree in id and text keep the same lines.  Null texts stay null
    and have no lines.
    """
    text = F.col(text_col).cast("string")
    split = F.split(text, "\n", -1)
    code = F.xxhash64(text)
    lines = docs.where(text.isNotNull()).select(F.col(id_col).alias("id"), code.alias("code"), F.posexplode(split).alias("number", "line"))
    lines = lines.where(has_text(F.col("line")))
    lines = lines.select(F.struct("id", "code", "number").alias("place"), F.xxhash64("line").alias("line_id"), "line")
    near = near_lines(lines.where(F.char_length("line") >= min_chars)).withColumn("near", F.lit(True))
    places = lines.select("place", "line_id")
    first = places.groupBy("line_id").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    known = first.join(near, "line_id", "left").where("near or first != last").select("line_id", "first", "near")
    repeated = places.join(known, "line_id").where("near or place > first").select("place.*")
    removed = repeated.groupBy("id", "code").agg(F.collect_set("number").alias("removed"))

    others = F.struct(*columns_of(docs, text_col))
    whole = docs.select(others.alias("others"), F.col(id_col).alias("own_id"), code.alias("own_code"), split.alias("parts"))
    joined = whole.join(removed, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_code") == F.col("code")), "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), F.coalesce("removed", F.array().cast("array<int>")))
    left = F.when(F.col("parts").isNotNull(), F.array_join(F.transform(kept, lambda i: F.get("parts", i)), "\n"))
    columns = (left.alias(c) if c == text_col else F.col("others")[c].alias(c) for c in docs.columns)
    return joined.select(
        F.struct(*columns).alias("doc"),
        F.when(F.col("parts").isNull(), 0).otherwise(F.size("parts")).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
    )
