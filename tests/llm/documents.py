"""Small made-up documents, with the odd cases that every job must bear."""

import random

WORDS = "stone river light morning paper window garden letter summer winter copper silver bridge market doctor".split()
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "hash string, size string, doc string, node string, kept string")


def prose(seed: int, words: int) -> str:
    """Words that rarely repeat in the same order, with some very common ones between them."""
    draw = random.Random(seed)
    return " ".join(draw.choice(("the", "of", draw.choice(WORDS) + draw.choice(WORDS), draw.choice(WORDS) + str(draw.randrange(99))))
                    for _ in range(words))


def frame(spark, rows):
    """Documents from ``(doc_id, text, lang, source)``, with further columns whose names jobs use themselves."""
    return spark.createDataFrame([(i, t, lang, s, None if t is None else len(t), "h", "s", "d", "n", "k")
                                  for i, t, lang, s in rows], SCHEMA)


def odd_rows():
    """Nulls in every column, empty and very long texts, ties, repeated rows."""
    long = prose(1, 20_000)
    same = prose(2, 80)
    return [(1, None, "en", "a"), (2, "", "en", None), (3, long, None, "a"), (4, same, "en", "a"), (4, same, "en", "a"),
            (5, same, "de", "b"), (None, same + " end", None, None), (None, prose(3, 90), "en", "b"), (7, " \n\t ", "en", "b"),
            (8, "short", "en", "b"), *((i, prose(i, 120), "en", "ab"[i % 2]) for i in range(10, 30))]
