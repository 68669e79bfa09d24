"""The digests that the jobs report, against texts whose repeated passages, credentials and
benchmark lines are made up for the test."""

import hashlib

import pytest

from starhouse.llm import jobs
from tests.llm.odd_rows import sentence

PASSAGE = sentence(77, 130)
SHOUTED = "".join(c.upper() if c.isascii() else c for c in sentence(700, 20))
SECRET = 'password = "abc123def"'  # made up


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    clean = [sentence(500 + i, 80) for i in range(4)]
    texts = [
        f"{clean[0]}\n{PASSAGE}\n{clean[1]}", clean[2], f"{sentence(601, 30)} {PASSAGE}", clean[3], None,
        f"é {SECRET} {sentence(602, 25)}", f"{sentence(603, 60)} {SHOUTED}",
    ]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(5, sentence(700, 20)), (12, "no such words")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, texts


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_planted_passages_go_and_clean_documents_stay(spark, folder):
    path, texts = folder
    got = {r.doc_id: r for r in jobs.repeated_passages(spark, path).collect()}
    size = len(PASSAGE.encode())
    assert {i: r.n_bytes for i, r in got.items()} == {i: len((t or "").encode()) for i, t in enumerate(texts)}
    assert {i for i, r in got.items() if r.n_removed} == {0, 2} and size <= got[0].n_removed <= size + 2
    kept = texts[0].replace(PASSAGE, "")
    assert got[0].n_removed == size and got[0].kept_sha256 == sha(kept)
    assert all(got[i].kept_sha256 == sha(texts[i] or "") for i in (1, 3, 4, 5, 6))


def test_first_occurrence_of_a_passage_stays(spark, folder):
    path, texts = folder
    got = {r.doc_id: r for r in jobs.later_copies_of_passages(spark, path).collect()}
    assert {i: r.n_removed for i, r in got.items() if r.n_removed} == {2: 130}
    assert got[2].kept_sha256 == sha(sentence(601, 30)) and got[0].kept_sha256 == sha(" ".join(texts[0].split()))


def test_secret_and_benchmark_digests(spark, folder):
    path, texts = folder
    found = {r.doc_id: r for r in jobs.document_secrets(spark, path).collect()}
    assert found[5].n_assign == 1 and found[5].base_sha256 == sha("assign:2:23") and found[1].base_sha256 == sha("")
    hits = {r.doc_id: r for r in jobs.benchmark_contamination(spark, path).collect()}
    assert (hits[6].n_hit, hits[6].n_items, hits[6].items_sha256, hits[6].contaminated) == (20, 1, sha("5"), True)
    assert not any(r.contaminated for i, r in hits.items() if i != 6)
