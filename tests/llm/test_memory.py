"""What workers remember stays bounded, and frequent parts stay known."""

from quill.llm.memory import Recent, kept_by_worker


def test_frequent_keys_survive_and_memory_is_bounded():
    recent, learned = Recent(most_bytes=100_000), []
    for batch in range(200):
        recent.turn()
        keys = {"often", *(f"once{batch}-{i}" for i in range(20))}
        new = recent.missing(keys)
        learned += new
        recent.learn(new, [key.encode() for key in new])
        assert all(recent.known[key] == key.encode() for key in keys)
        assert len(recent.known) + len(recent._older) < 600
    assert learned.count("often") == 1 and len(learned) == 200 * 20 + 1


def test_a_worker_keeps_one_object():
    made = []
    for key in (1, 1, 2, 2, 1):
        kept_by_worker(key, lambda: made.append(key) or key)
    assert made == [1, 2, 1]
