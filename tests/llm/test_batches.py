"""What worker processes keep between tasks."""

from folio.llm import batches


def test_a_worker_keeps_one_thing_at_a_time():
    first = batches.held(list, "ab")
    assert batches.held(list, "ab") is first
    assert batches.held(set, "ab") == {"a", "b"} and len(batches._held) == 1
    batches.let_go()
    assert not batches._held
