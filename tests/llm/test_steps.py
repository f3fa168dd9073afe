from wattspan.llm.steps import batch_rows


def test_splits_batches_at_byte_or_row_limit():
    small_row = (1, b"x", None)
    large_row = (2, b"x" * 3000, "y" * 3000)
    rows = [small_row] * 5 + [large_row] * 3 + [small_row]
    batches = list(batch_rows(rows, lot_bytes=10_000, max_rows=4))
    assert [len(batch) for batch in batches] == [4, 3, 2]
    assert [row for batch in batches for row in batch] == rows


def test_empty_input_yields_no_batches():
    assert not list(batch_rows([], lot_bytes=1))
