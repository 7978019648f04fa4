"""Inputs that would hang a task or fill its memory, and columns with unusual names."""

from __future__ import annotations

import random
import time
import tracemalloc

from pyspark.sql import functions as F

from ledgerflow.llm import bpe, decontamination, lines, personal_data, quality, simhash
from ledgerflow.llm.components import components
from tests.llm.samples import frame, odd_texts, prose


def test_fingerprints_that_differ_in_few_bits_are_parted(spark):
    """All differ only in bits that the first mask leaves out."""
    free = [bit for bit in range(simhash.BITS) if not simhash.covering_masks(3)[0] >> bit & 1][:16]
    prints = [sum(1 << bit for n, bit in enumerate(free) if number >> n & 1) for number in range(0, 2**16, 37)]
    table = spark.createDataFrame([(simhash._signed(p),) for p in prints], "print long")
    found = components(simhash.links(table, 3, bucket=600))
    root = {row.node: row.root for row in found.collect()}
    groups = {p: p for p in prints}

    def top(p):
        while groups[p] != p:
            p = groups[p]
        return p

    for n, a in enumerate(prints):
        for b in prints[:n]:
            if (a ^ b).bit_count() <= 3:
                groups[max(top(a), top(b))] = min(top(a), top(b))
    together = {}
    for p in prints:
        together.setdefault(top(p), set()).add(root.get(simhash._signed(p), p))
    assert all(len(roots) == 1 for roots in together.values())
    assert len(set().union(*together.values())) == len(together)


def test_many_phone_numbers_take_time_in_proportion():
    # Made-up numbers.
    text = "".join(f"call +1 202 555 {n % 10_000:04d} or 202-555-{n % 10_000:04d}\n" for n in range(40_000))
    start = time.process_time()
    spans = personal_data.find(text)
    assert sum(span.kind == "phone" for span in spans) == 40_000
    assert time.process_time() - start < 20


def test_overlaps_are_found_as_by_comparing_with_each_span():
    pick = random.Random(1)
    for _ in range(300):
        spans = [personal_data.Span("ip", start, start + pick.randint(1, 6), 1.0) for start in (pick.randint(0, 40) for _ in range(pick.randint(0, 8)))]
        taken = personal_data._covered(spans)
        for start in range(48):
            for end in range(start + 1, start + 5):
                assert personal_data._overlaps(taken, start, end) == any(start < s.end and s.start < end for s in spans)


def test_long_words_are_not_remembered():
    vocabulary = bpe.Vocabulary({bytes([n]): n for n in range(256)})
    encode = vocabulary.encoder()
    tracemalloc.start()
    try:
        for n in range(100):
            text = (chr(0x4E00 + n) * 5_000).encode()
            assert vocabulary.decode(encode(text)) == text
        assert tracemalloc.get_traced_memory()[0] < 2_000_000
    finally:
        tracemalloc.stop()


def test_other_columns_may_have_any_name(spark):
    docs = frame(spark, odd_texts()).withColumn("a.b", F.lit(1)).withColumn("c`d", F.lit(2))
    labels = spark.createDataFrame([(n, n % 2, 0) for n in range(12)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, prose(11, 20))], "item_id long, text string")
    results = [
        lines.drop_repeated_lines(docs).select("doc.*"), simhash.keep_one(docs), quality.keep_good(docs, labels), decontamination.clean(docs, items),
    ]
    for result in results:
        assert result.columns == docs.columns
        result.collect()


def test_lines_are_near_if_a_space_came_went_or_changed(spark):
    words = [f"word{i}" for i in range(30)]
    line = " ".join(words)
    changed = [line.replace(f"{words[i]} {words[i + 1]}", f"{words[i]}{between}{words[i + 1]}") for i in (0, 7, 8, 15, 28) for between in ("", "-", "  ")]
    farther = line.replace("word7 word8", "other")
    docs = spark.createDataFrame([(1, "\n".join([farther, line, *changed]))], "doc_id long, text string")
    assert lines.drop_repeated_lines(docs).first().doc.text.split("\n") == [farther, line]
