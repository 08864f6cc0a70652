"""Patterns equal the plain regular expressions; the tagger adds other spellings. All numbers and addresses are made up."""

import random
import re

from reachlens.llm import personal_data as personal

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")) or kind == "card" and 16 <= len(digits) <= 19 and personal.luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15:
                out.append((kind, m.start(), m.end()))
    return out


def test_patterns():
    pick = random.Random(4)
    for signs in ("a@.b-", "12.3", "1 -2345", "+1 (2).-", "a@.1+ -(b"):
        for _ in range(4_000):
            text = "".join(pick.choice(signs) for _ in range(pick.randint(0, 40)))
            assert personal.pattern_spans(text) == plain(text), text
    text = "a" * 500 + "@b.c " + "x" * 64 + "@b.c" + "y" * 63 + "@q.r" + "y" * 129 + "@q.r"
    assert personal.pattern_spans(text) == plain(text)


def test_tagger_adds_other_spellings():
    texts = ["call (415) 555-2671 today", "card 4111.1111.1111.1111 ok", "mail anna.b @ host.com now", "version 2.0.1 of 2024-01-05, key=58f1c0de77", "x a.b@c.de +1 (269) 555-3296 4524132264652876 and"]
    added = [[(kind, text[a:b]) for kind, a, b in found[1]] for text, found in zip(texts, personal.find_spans(texts, personal.trained_tagger()))]
    assert added[:4] == [[("phone", "(415) 555-2671")], [("card", "4111.1111.1111.1111")], [("email", "anna.b @ host.com")], []]


def test_held_out_windows():
    source = personal.Examples(77)
    texts, tags = zip(*[source.window() for _ in range(300)])
    from reachlens.llm.tagger import classes
    import numpy as np
    found, _ = personal.trained_tagger().decode(np.stack([classes(t) for t in texts]))
    assert (found == np.stack(tags)).mean() > 0.95
