import pyarrow as pa
import pytest

from tablesweep.llm import batches


@pytest.fixture
def releases(monkeypatch):
    calls = []
    original_release = batches.release_memory
    monkeypatch.setattr(
        batches, "release_memory", lambda: calls.append(original_release())
    )
    return calls


@pytest.mark.parametrize("texts", [[], [""], ["ab", "", "c" * 50, "d", "éé", "f"]])
def test_slice_by_bytes_covers_each_text_once_and_releases_memory(texts, releases):
    chunks = [
        texts[span] for span in batches.slice_by_bytes(pa.array(texts, pa.string()), 4)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(len("".join(chunk[:-1]).encode()) < 4 for chunk in chunks)
    assert len(releases) == 1


def test_iter_rows_preserves_order_and_releases_memory(releases):
    batch = pa.record_batch({"id": [1, 2, None], "text": ["a", None, "c"]})
    assert list(batches.iter_rows(batch, step=2)) == [(1, "a"), (2, None), (None, "c")]
    assert len(releases) == 1
