import random

from faregrid.llm.syncmers import anchors, likeness


def test_short_texts_differ():
    rnd = random.Random(6)
    texts = ["".join(rnd.choice("abcdefgh ") for _ in range(size)).encode() for size in range(1, 130)]
    found = [anchors(text) for text in texts]
    for text, here in zip(texts, found, strict=True):
        assert len(here[1]) and likeness(here, anchors(text)) == 1.0
        assert likeness(here, anchors(b"")) == 0.0
    assert all(likeness(a, b) == 0.0 for i, a in enumerate(found) for b in found[:i])
