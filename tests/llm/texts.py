"""Made-up texts for the tests: words drawn from small vocabularies, copies, and odd rows."""

import random

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def words(rng, n, vocabulary="abcdefghij", length=4):
    return ["".join(rng.choice(vocabulary) for _ in range(rng.randint(1, length))) for _ in range(n)]


def documents(seed=1, n=60, copies=25):
    """Rows ``(doc_id, text)``: different texts, exact copies, copies with a few changed words, and odd ones."""
    rng = random.Random(seed)
    base = [" ".join(words(rng, rng.randint(6, 90))) for _ in range(n)]
    for _ in range(copies):
        own = rng.choice(base[:8]).split()
        for _ in range(rng.randint(0, 3)):
            own[rng.randrange(len(own))] = "changed" + str(rng.randrange(99))
        base.append(" ".join(own))
    odd = [None, "", " \n\t ", "one", "ONE", "two words", "É é", "a " * 3000, "line\n\nline\nline"]
    rows = list(enumerate(base + odd))
    rng.shuffle(rows)
    return rows
