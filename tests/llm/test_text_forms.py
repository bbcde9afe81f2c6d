"""Manifests, rearranged texts and piece ids, against plain Python on rows made up for these tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import fill_in_middle, merkle_manifest, piece_encoding

SCHEMA = "doc_id long, text string, lang string, source string, n string, ids string, `key` string, output string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def odd(spark):
    """Missing values, empty and long texts, marks, repeated rows and ids, and columns named like the operators' own."""
    texts = [None, "", "\n", "one line", "a\n\nb\n", "x\ny", "has <P> in it\nand more", "é\r\n漢字\n😀 龘\n" * 40, " \t ", "word " * 60_000, "a" * 70_000]
    rows = [(k, text, "en" if k % 3 else None, f"s{k % 2}" if k % 4 else None, *["clash"] * 4) for k, text in enumerate(texts)]
    rows += [rows[5], rows[5], (5, "other text", None, "s1", *["clash"] * 4), (None, "no id", *[None] * 6), (None, *[None] * 7)]
    return spark.createDataFrame(rows, SCHEMA)


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top digest, and for each leaf what stands before and after its path on every level."""
    proofs, places = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[k : k + 16] for k in range(0, len(digests), 16)]
        for leaf, place in enumerate(places):
            run, at = runs[place // 16], place % 16
            proofs[leaf].append(("".join(run[:at]), "".join(run[at + 1 :])))
            places[leaf] = place // 16
        digests = [sha("".join(run)) for run in runs]
    return digests[0], proofs


def expected_manifest(rows: list[tuple]) -> list[tuple]:
    """(doc_id, leaf, subroot, digest of the proof, root) of rows (doc_id, source, text)."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], sha("".join(map(field, row)))))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    for own in groups.values():
        own.sort(key=lambda leaf: (leaf[0] is not None, leaf[0] or 0, leaf[1]))
    trees = [tree([leaf for _, leaf in groups[name]]) for name in names]
    root, upper = tree([top for top, _ in trees])
    found = []
    for name, (subroot, proofs), above in zip(names, trees, upper):
        for (doc_id, leaf), proof in zip(groups[name], proofs):
            found.append((doc_id, leaf, subroot, sha("".join(a + b for a, b in proof + above)), root))
    return found


@pytest.mark.parametrize("block_bits", [12, 3])
def test_manifest_equals_trees_built_in_one_place(spark, monkeypatch, block_bits):
    monkeypatch.setattr(merkle_manifest, "BLOCK_BITS", block_bits)
    rng = random.Random(5)
    sizes = {"whole run": 16, "one": 1, "three levels": 290, None: 17, "ünicode": 33} | {f"small {k}": 2 for k in range(15)}
    rows = [(rng.randrange(10**6), name, f"text {k}") for name, size in sizes.items() for k in range(size)]
    rows += [rows[20], rows[20], (None, "one", None), (rows[30][0], rows[30][1], "same id, other text")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    checked = merkle_manifest.check_rows(merkle_manifest.build_manifest(docs, ["doc_id", "source", "text"]), with_proofs=True).collect()
    found = [(row["key"], row["leaf"], row["subroot"], row["proof_sha256"], row["root"]) for row in checked]
    assert sorted(found, key=repr) == sorted(expected_manifest(rows), key=repr)
    assert all(row["verified"] and merkle_manifest.fold(row["leaf"], row["proof"]) == row["root"] for row in checked)


def test_changed_rows_fail_their_check_and_no_others(spark):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.concat(F.lit("Text "), "id").alias("text"))
    changed = F.when(F.col("doc_id") % 7 == 0, merkle_manifest.lower_ascii(F.col("text"))).otherwise(F.col("text"))
    manifest = merkle_manifest.build_manifest(docs, ["doc_id", "text"], claimed=merkle_manifest.row_digest(F.col("doc_id"), changed))
    assert all(row["verified"] == (row["key"] % 7 > 0) for row in merkle_manifest.check_rows(manifest).collect())


def test_manifest_of_odd_rows_and_of_none(odd):
    fields = ["doc_id", "text", "lang"]
    assert merkle_manifest.check_rows(merkle_manifest.build_manifest(odd, fields)).where("verified").count() == odd.count()
    nothing = merkle_manifest.build_manifest(odd.limit(0), fields)
    assert nothing.root is None and merkle_manifest.check_rows(nothing).count() == 0


def expected_form(doc_id, text: str | None) -> tuple:
    text = text or ""
    lines, digest = re.findall(r"[^\n]*\n|[^\n]+", text), sha(f"7:{'' if doc_id is None else doc_id}")
    one, two, _, order = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    low, high = sorted((one % (len(lines) + 1), two % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    moved = f"<S>{suffix}<P>{prefix}<M>{middle}" if order % 100 < 50 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), "spm" if order % 100 < 50 else "psm", len(prefix), len(middle), moved


def test_rearranged_texts_equal_plain_slicing_and_come_back(odd, spark):
    rng = random.Random(2)
    more = [(100 + k, "".join(rng.choice(["a", "é", "\n", "<", "P>", "M>", "\r\n"]) for _ in range(rng.randrange(12)))) for k in range(400)]
    docs = odd.select("doc_id", "text", "n", "output").unionByName(spark.createDataFrame(more, "doc_id long, text string"), allowMissingColumns=True)
    moved = fill_in_middle.move_middles(docs)
    back = moved.withColumn("back", fill_in_middle.original(F.col("output"), F.col("form"))).collect()
    found = [(row["doc_id"], row["n"], row["form"], row["prefix_chars"], row["middle_chars"], row["output"]) for row in back]
    rows = docs.collect()
    assert sorted(found, key=repr) == sorted(((row["doc_id"], *expected_form(row["doc_id"], row["text"])) for row in rows), key=repr)
    assert sorted((row["doc_id"] or -1, row["back"]) for row in back) == sorted((row["doc_id"] or -1, row["text"] or "") for row in rows)
    assert fill_in_middle.move_middles(docs.limit(0)).count() == 0


def test_a_share_of_texts_is_rearranged(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    forms = {row["form"]: row["count"] for row in fill_in_middle.move_middles(docs, rate=40, suffix_first=25).groupBy("form").count().collect()}
    assert abs(forms["plain"] - 2400) < 150 and abs(forms["spm"] - 400) < 90 and abs(forms["psm"] - 1200) < 130


def test_ids_and_decoded_texts_equal_the_library(odd):
    library = piece_encoding.encoder(piece_encoding.read_model()).library
    encoded = piece_encoding.encode_pieces(odd)
    found = piece_encoding.decode_pieces(encoded).collect()
    texts = [row["text"] or "" for row in odd.collect()]
    ids = [library.encode(text, add_bos=True, add_eos=True) for text in texts]
    assert sorted(row["ids"] for row in found) == sorted(ids)
    assert sorted((row["ids_sha256"], row["text"]) for row in found) == sorted(
        (hashlib.sha256(np.array(own, "<u4").tobytes()).hexdigest(), library.decode(own)) for own in ids
    )
    assert all(row["output"] == "clash" for row in found if row["doc_id"] is not None)
    assert piece_encoding.decode_pieces(piece_encoding.encode_pieces(odd.limit(0))).count() == 0


def test_prefix_table_finds_what_merging_finds():
    encoder, rng = piece_encoding.encoder(piece_encoding.read_model()), random.Random(1)
    signs = ["▁", " ", "   ", "a", "b", "in", "the", "ing", "é", "漢", "龘", "\n", "\t", "\r", "aaa", "\xa0", "　", "<s>", "ﬁ", "😀", "00", "\x00", ");", "//"]
    for _ in range(4000):
        text = "".join(rng.choice(signs) for _ in range(rng.randrange(30)))
        assert list(encoder.encode(text)) == encoder.library.encode(text, add_bos=True, add_eos=True)


def test_long_texts_are_cut_only_between_words(monkeypatch):
    monkeypatch.setattr(piece_encoding, "STRETCH", 5)
    encoder = piece_encoding.encoder(piece_encoding.read_model())
    for text in ("some words  and    more\nof them " * 9, " " * 300 + "end", "onelongword" * 30):
        assert list(encoder.encode(text)) == encoder.library.encode(text, add_bos=True, add_eos=True)
