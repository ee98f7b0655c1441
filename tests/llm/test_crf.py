import itertools

import numpy as np

from tessera.llm import crf


def test_training_and_decoding_against_all_paths():
    rng, sequences, labels = np.random.default_rng(0), [], []
    for _ in range(120):
        label, names, seen = "b", [], []
        for _ in range(rng.integers(1, 9)):
            label = label if rng.random() < 0.8 else "ab"["ba".index(label)]
            names.append(label)
            seen.append([label if rng.random() < 0.8 else "unclear"])
        labels.append(names)
        sequences.append(seen)
    model = crf.train(sequences, labels)
    scores, lengths = model.scores([p for s in sequences for p in s]), np.array([len(s) for s in sequences])
    path = model.decode(scores, lengths)
    assert np.mean(path == [model.labels.index(x) for s in labels for x in s]) > 0.9
    for end, length in zip(np.cumsum(lengths), lengths):
        own = scores[end - length:end]
        value = lambda p: model.first[p[0]] + sum(own[i, x] for i, x in enumerate(p)) + sum(model.moves[x, y] for x, y in itertools.pairwise(p))
        assert np.isclose(value(path[end - length:end]), max(map(value, itertools.product(range(2), repeat=int(length)))))
