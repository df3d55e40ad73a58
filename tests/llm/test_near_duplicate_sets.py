import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from riskroll.llm import near_duplicates as nd


def shingles_of(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_brute_force(docs):
    """Smallest doc_id that links reach from each document, by comparing all pairs."""
    sets = {doc_id: shingles_of(text) for doc_id, text in docs}
    least = {doc_id: doc_id for doc_id in sets}

    def root(x):
        while least[x] != x:
            x = least[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                least[high] = low
    return sorted((doc_id, len(sets[doc_id]), root(doc_id)) for doc_id in sets)


def edited(rng, words, share):
    """A copy with some of its words replaced, and sometimes with a part cut off or added."""
    words = [f"x{rng.random()}" if rng.random() < share else w for w in words]
    cut = rng.choice([0, 0, len(words) // 8, len(words) // 5])
    return words[cut:] if rng.random() < 0.5 else words + [f"y{rng.random()}" for _ in range(cut)]


def test_sets_of_all_sizes_equal_brute_force(spark):
    rng = random.Random(8)
    passage = [f"p{i}" for i in range(60)]  # stands in half of all texts
    docs = []
    for size in (5, 6, 7, 8, 9, 10, 12, 16, 30, 52, 100, 195, 200, 390, 500, 900, 1600):
        for _ in range(3):
            words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
            if rng.random() < 0.5:
                words[size // 2 : size // 2] = passage
            docs += [" ".join(edited(rng, words, share)) for share in (0, 0.02, 0.03, 0.04, 0.06)]
    docs += [f"line {i}" for i in range(150)] + [f"one two three four five {i}" for i in range(60)]
    docs = list(enumerate(docs))
    rng.shuffle(docs)
    found = nd.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string").repartition(5))
    assert sorted(tuple(r) for r in found.collect()) == groups_by_brute_force(docs)


@pytest.mark.parametrize("own", [True, False])
def test_similar_sets_share_a_segment_that_the_larger_one_looks_up(own):
    """Whatever segments the larger set passes over, one that both share is left, though all differences fall apart."""
    rng = np.random.default_rng(2)
    tried = 0
    for size in [*range(4, 60), 95, 96, 191, 192, 250, 383, 384, 700, 1500]:
        for _ in range(8):
            larger = rng.integers(1, 2**64 - 1, size, dtype=np.uint64)
            smaller_size = int(rng.integers(-(-size * 3 // 4), size + 1))
            changed = (size + smaller_size) // 7 - (size - smaller_size)
            kept = smaller_size - max(0, changed) // 2
            smaller = np.concatenate([rng.permutation(larger)[:kept], rng.integers(1, 2**64 - 1, smaller_size - kept, dtype=np.uint64)])
            if 100 * kept < 75 * (size + smaller_size - kept):
                continue
            if (nd.band_of(np.array([size])) == nd.band_of(np.array([smaller_size])))[0] != own or kept == size:
                continue
            tried += 1
            asked = [nd._signatures(np.sort(larger), np.array([size]), kind) for kind in (True, False)]
            offered = nd._signatures(np.sort(smaller), np.array([smaller_size]), True)
            offered = set(offered["signature"][offered["own"]].tolist())
            left = False
            for found in asked:
                for part in np.unique(found["part"]):
                    at = found["part"] == part
                    both = sum(s in offered for s in found["signature"][at].tolist())
                    left |= both > max(0, int(found["spare"][at][0]))
            assert left, (size, smaller_size, kept)
    assert tried > 20


def test_parities_reject_sets_that_share_half():
    rng = np.random.default_rng(1)
    base = rng.integers(1, 2**64 - 1, 267, dtype=np.uint64)
    sets = [np.sort(np.concatenate([base, rng.integers(1, 2**64 - 1, 133, dtype=np.uint64)])) for _ in range(30)]
    sizes = np.full(30, 400)
    parities, lengths = nd._parities(np.concatenate(sets), sizes)
    parts = nd.parts_in(nd.band_of(sizes))[0]
    own = parities.reshape(30, parts, 4).view(np.uint64)
    differing = np.bitwise_count(own[:, None] ^ own[None]).sum(axis=3)[np.triu_indices(30, 1)]
    assert lengths.tolist() == [4 * parts] * 30
    assert (differing * parts * 7 <= 800).any(axis=1).mean() < 0.01


class TaskOf:
    """Stands for a table and hands back the function that would run in each of its tasks."""

    def select(self, *columns):
        return self

    def mapInArrow(self, task, schema):
        return task


def test_signing_many_texts_takes_little_memory():
    # Made-up texts of 5 MB in all, which reach a task at once.
    draw = np.random.default_rng(3)
    texts = pa.array([" ".join(f"w{n}" for n in draw.integers(0, 5_000, 300)) for _ in range(2_800)])
    sign = nd.sign_sets(TaskOf())
    tracemalloc.start()
    rows = sum(batch.num_rows for batch in sign([pa.RecordBatch.from_arrays([texts], ["text"])]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows > 0 and peak < 60e6
