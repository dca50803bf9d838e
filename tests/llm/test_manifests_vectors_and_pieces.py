"""Manifests against a plain tree, vector codes against full comparison, pieces against the library."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from colloq.llm import merkle, pieces, vectors

LIBRARY = sentencepiece.SentencePieceProcessor(model_file=pieces.model_file())
OWN = pieces.WordPieces(open(pieces.model_file(), "rb").read())


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[list[str]]]]:
    """Root, and for each leaf the siblings [left, right] of every level."""
    level, owners = leaves, [[k] for k in range(len(leaves))]
    steps = [[] for _ in leaves]
    while len(level) > 1:
        after, groups = [], []
        for low in range(0, len(level), 8):
            run = level[low : low + 8]
            for at in range(len(run)):
                for leaf in owners[low + at]:
                    steps[leaf].append(["".join(run[:at]), "".join(run[at + 1 :])])
            after.append(digest("".join(run)))
            groups.append([leaf for own in owners[low : low + 8] for leaf in own])
        level, owners = after, groups
    return level[0], steps


@pytest.mark.parametrize("leaves, height", [(1, 0), (1, 3), (7, 1), (8, 1), (9, 2), (64, 2), (65, 3), (500, 3), (512, 3)])
def test_log_places_follow_from_subtree_sizes(leaves, height):
    names = [digest(str(k)) for k in range(leaves)]
    log = merkle.append_nodes(names, height)
    level = names
    for h in range(height + 1):
        places = merkle.postorder(h, np.arange(len(level)), leaves, height)
        assert [log[k] for k in places] == level
        level = [digest("".join(level[k : k + 8])) for k in range(0, len(level), 8)]


def test_manifest_equals_a_plain_tree(spark):
    sizes = {"a": 1, "b": 513, "c": 8, "d": 4_700, "": 9}
    rows = [(tree, k, digest(f"{tree}{k}")) for tree, n in sizes.items() for k in range(n)]
    random.Random(1).shuffle(rows)
    found = merkle.manifest(spark.createDataFrame(rows, "tree string, id long, hash string"), ["id"])
    folded = found.withColumn("folded", merkle.fold("hash", "steps")).collect()
    trees = {t: plain_tree([digest(f"{t}{k}") for k in range(n)]) for t, n in sizes.items()}
    root, above = plain_tree([trees[t][0] for t in sorted(trees)])
    assert len(folded) == len(rows)
    for r in folded:
        subroot, steps = trees[r.tree]
        assert [list(s) for s in r.steps] == steps[r.id] + above[sorted(trees).index(r.tree)]
        assert (r.subroot, r.root, r.folded) == (subroot, root, root)


def test_document_manifest_shows_altered_texts(spark, scratch):
    docs = [(k, None if k == 3 else ("Ab" if k % 2 else "ab") * (k % 5), ["en", None, "fr"][k % 3], "é" if k % 4 else None, k, "x")
            for k in range(40)] + [(41, "X" * 300_000, "xx", "s", None, "y")]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, hash string")
    table.write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in merkle.document_manifest(spark, scratch).collect()}
    assert len(rows) == len(docs)
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    for k, text, lang, source, n, _ in docs:
        assert rows[k].leaf == digest("".join(map(part, (k, source, lang, n, text))))
        changed = zlib.crc32(str(k).encode()) % 3 == 0 and text is not None and text != text.lower()
        assert rows[k].verified == (not changed)
    table.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    assert merkle.document_manifest(spark, f"{scratch}/none").count() == 0


def plain_codes(data: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = ((data[:, :, None] - books[None]) ** 2).sum(axis=3)
    return distances.argmin(axis=2), distances.min(axis=2)


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 16), st.integers(1, 30))
def test_balls_find_the_nearest_entry(seed, entries, spread):
    rng = np.random.default_rng(seed)
    data = rng.integers(-spread, spread, (200, 3, 2))  # small numbers, so that many distances tie
    books = rng.integers(-spread, spread, (3, entries, 2))
    found = vectors.nearest_entries(data, rng.integers(0, entries, (200, 3)), books)
    for own, plain in zip(found, plain_codes(data, books)):
        assert (own == plain).all()


def test_codes_equal_plain_rounds(spark, scratch):
    rng = np.random.default_rng(3)
    data = rng.normal(0, 0.2, (700, 16)).astype(np.float32)
    data[100:300] = data[100]  # many copies of one vector
    rows = [(k, v.tolist(), None if k % 7 == 0 else k % 3) for k, v in enumerate(data)]
    odd = [(-1, None, 1), (-2, [float("nan")] * 16, 1), (-3, [None] * 16, 1), (-4, [float("inf")] * 16, None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    table.repartition(5).write.parquet(f"{scratch}/embeddings.parquet")
    whole = np.floor(data.astype(np.float64) * 4096).astype(np.int64).reshape(-1, 8, 2)
    books = whole[:16].transpose(1, 0, 2).copy()
    for _ in range(6):
        codes, _ = plain_codes(whole, books)
        for p in range(8):
            for e in set(codes[:, p].tolist()):
                books[p, e] = whole[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    codes, errors = plain_codes(whole, books)
    total = {}
    for (_, _, label), e in zip(rows, errors.sum(axis=1).tolist()):
        total[label] = total.get(label, 0) + e
    found = {r.vec_id: r for r in vectors.embedding_codes(spark, scratch).collect()}
    assert sorted(found) == [r[0] for r in rows]
    for (k, _, label), code, error in zip(rows, codes, errors.sum(axis=1).tolist()):
        assert (found[k].code, found[k].error, found[k].label_error) == (bytes(code.tolist()).hex(), error, total[label])
    assert found[0].codebooks_sha256 == digest(",".join(map(str, books.ravel().tolist())))
    table.where("vec_id < 0").write.parquet(f"{scratch}/none/embeddings.parquet")
    assert vectors.embedding_codes(spark, f"{scratch}/none").count() == 0


def test_vectors_of_several_lengths_are_refused(spark):
    table = spark.createDataFrame([(1, 1, [0.5] * 8), (2, 1, [0.5] * 16)], "vec_id long, label int, vector array<double>")
    with pytest.raises(ValueError):
        vectors.compress(table)


TEXT = st.text(st.characters(exclude_categories=["Cs"]), max_size=40) | st.text("ab ▁\n\t.é中\x00", max_size=60)


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXT, max_size=4))
def test_pieces_equal_the_library(texts):
    ids = OWN.encode(texts)
    assert [x.tolist() for x in ids] == [LIBRARY.encode(t) for t in texts]
    assert OWN.decode(ids) == [LIBRARY.decode(LIBRARY.encode(t)) for t in texts]


def test_document_piece_digests(spark, data_dir, scratch):
    odd = [None, "", " ", "  a  b\t\n\n c", "<s>▁</s>", "ab" * 400_000, "\U0001F600 " * 30_000, "a" + " " * 5_000]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    docs.union(spark.createDataFrame([(-k, t) for k, t in enumerate(odd, 1)], docs.schema)).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in pieces.document_piece_digests(spark, scratch).collect()}
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{scratch}/documents.parquet").collect()}
    assert rows.keys() == texts.keys()
    for k, text in texts.items():
        ids = LIBRARY.encode(text)
        assert (rows[k].n_tokens, rows[k].ids_sha256) == (len(ids), digest(",".join(map(str, ids))))
        assert rows[k].decoded_sha256 == digest(LIBRARY.decode(ids) if ids else "")
