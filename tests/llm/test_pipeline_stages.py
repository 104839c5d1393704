"""Decisions of the corpus pipeline on rows made up here: missing, repeated and clashing ids."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from matchlytics.llm import embedding_dedup

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def invented(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(words))


def frame(spark, rows):
    return spark.createDataFrame([(i, text, "en", "s", len(text or "")) for i, text in rows], DOCS)


def ids_and_texts(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_one_document_of_each_group_stays(spark):
    a, b, c = invented(1), invented(2), invented(3)
    rows = [(5, a), (3, a + " end"), (None, a), (7, b), (7, b), (7, c), (9, c), (None, invented(4)), (None, invented(4)), (1, None), (2, None), (4, "")]
    kept = corpus_pipeline.keep_first_of_similar(spark, frame(spark, rows), "")
    expected = [(3, a + " end"), (7, b), (7, c), (None, invented(4)), (1, None), (2, None), (4, "")]
    assert ids_and_texts(kept) == sorted(expected, key=repr)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert corpus_pipeline.keep_first_of_similar(spark, frame(spark, rows).limit(0), "").count() == 0


def test_widely_copied_documents_leave_one_behind(spark):
    """Near copies on many sites are still recognised after shared lines were cut."""
    body = [invented(20 + i, 40) for i in range(5)]
    rows = [(i, "\n".join([*body, f"seen {i}"]), "en", f"s{i}", 1) for i in range(8)]
    rows += [(20 + i, f"{invented(40 + i)}\nshared by all sites", "en", f"s{i}", 1) for i in range(8)]
    cut = corpus_pipeline.remove_shared_lines(spark, spark.createDataFrame(rows, DOCS), "")
    kept = dict(ids_and_texts(corpus_pipeline.keep_first_of_similar(spark, cut, "")))
    assert sorted(kept) == [0, *range(20, 28)]
    assert sum("shared by all sites" in text for text in kept.values()) == 1


def test_contaminated_rows_go_and_others_with_their_id_stay(spark, tmp_path):
    item = invented(8, 14)
    spark.createDataFrame([("i1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [(1, invented(5)), (None, invented(6)), (2, None), (3, "")]
    leaking = [(1, f"x {item} y"), (None, item), (4, item.upper())]
    kept = corpus_pipeline.drop_contaminated(spark, frame(spark, clean + leaking), str(tmp_path))
    assert ids_and_texts(kept) == sorted(clean, key=repr)


@pytest.mark.parametrize("rank", [4, 8, 16])
@pytest.mark.parametrize("vectors", [6000, 1_000_000])
def test_neighbours_meet_where_data_vary_in_few_directions(rank, vectors):
    rng = np.random.default_rng(rank)
    points = rng.standard_normal((6000, rank)) @ rng.standard_normal((rank, 64))
    # Near copies along the same directions, so that every rank has links.
    near = points[:3000] + 0.25 * rng.standard_normal((3000, rank)) @ rng.standard_normal((rank, 64))
    points = np.concatenate([points, near])
    points /= np.linalg.norm(points, axis=1)[:, None]
    grid = embedding_dedup.fit_grid(points, vectors, 0.93, 0.99)
    own, who, cells = embedding_dedup.visited_cells(points, grid)
    left, right = np.nonzero(np.triu(points @ points.T >= 0.93, 1))
    visits = np.sort(who * (len(grid.first) * len(grid.second)) + cells)
    wanted = left * (len(grid.first) * len(grid.second)) + own[right]
    back = right * (len(grid.first) * len(grid.second)) + own[left]

    def met(keys):
        return visits[np.minimum(np.searchsorted(visits, keys), len(visits) - 1)] == keys

    assert len(left) > 500 and (met(wanted) | met(back)).mean() >= 0.99
