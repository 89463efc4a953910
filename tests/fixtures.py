"""Small hand-made inputs with known results.

The stop-word list here is a short made-up one; it holds exactly the function
words these examples need.
"""

from __future__ import annotations

import json

STOP_WORDS = ["the", "and", "of", "it", "is", "what", "don", "t", "we"]

# (text, training tokens, message words)
ANALYZER_CASES = [
    ("The cat, the CAT!", ["cat", "cat"], ["cat"]),
    ("don't stop", ["stop"], ["stop"]),
    ("we'll see", ["ll", "see"], ["ll", "see"]),
    ("snake_case 42", ["snake_case", "42"], ["42", "snake_case"]),
    ("naïve café", ["na", "ve", "caf"], ["caf", "nave"]),
    ("bre😀ad", ["bre", "ad"], ["bread"]),
    ("RT @bob: #Go https://t.co/x1", ["rt", "bob", "go", "https", "co", "x1"], ["bob", "co", "go", "https", "rt", "x1"]),
    ("[deleted]", ["deleted"], ["deleted"]),
    ("", [], []),
    (None, [], []),
]

# Training corpus: four topics, one of which ("quiet") has no token at all.
CORPUS = [
    ("space", "The rocket reached orbit. Rocket launch!"),
    ("space", "Launch day"),
    ("cooking", "Bake the bread, slice the bread"),
    ("cooking", "Soup day"),
    ("tiny", "rocket day"),
    ("quiet", "It is what it is"),
]

TOTALS = {"space": 7, "cooking": 6, "tiny": 2, "quiet": 0}

TF = {
    ("day", "cooking"): 1 / 6,
    ("day", "space"): 1 / 7,
    ("day", "tiny"): 1 / 2,
    ("rocket", "space"): 2 / 7,
    ("rocket", "tiny"): 1 / 2,
    ("launch", "space"): 2 / 7,
    ("orbit", "space"): 1 / 7,
    ("reached", "space"): 1 / 7,
    ("bread", "cooking"): 2 / 6,
    ("bake", "cooking"): 1 / 6,
    ("slice", "cooking"): 1 / 6,
    ("soup", "cooking"): 1 / 6,
}

MESSAGES = [
    (1, "Rocket ROCKET orbit"),
    (2, "rocket"),
    (3, "the and of"),
    (4, "zebra"),
    (5, "day"),
    (6, "bre😀ad"),
]

# (top_k, min_total) -> label or status per message id 1, 2, 5, 6
GATED = {
    (2, 2): {1: "space", 2: "space", 5: "cooking", 6: "cooking"},
    (1, 2): {1: "space", 2: "below_threshold", 5: "below_threshold", 6: "cooking"},
    (2, 6): {1: "space", 2: "space", 5: "below_threshold", 6: "below_threshold"},
}
BEST = {1: "space", 2: "tiny", 5: "tiny", 6: "cooking"}
BEST_TF = {1: "tiny", 2: "tiny", 5: "tiny", 6: "cooking"}

SCORES = {
    1: {"space": 0.396084, "tiny": 0.346574},
    2: {"tiny": 0.346574, "space": 0.198042},
    5: {"tiny": 0.143841, "cooking": 0.047947, "space": 0.041097},
    6: {"cooking": 0.462098},
}

TIE_CORPUS = [("a", "shared alpha"), ("b", "shared beta")]
TIE_LABELS = {"shared": "a", "alpha beta": "a", "shared beta": "b"}

# Raw message lines (made up for the test) with the ingest outcome of each.
INGEST_LINES = [
    ('{"id":1,"text":"rocket","lang":"en"}', "accepted"),
    ('{"id":2,"text":"cohete","lang":"es"}', "not_en"),
    ('{"delete":{"id":3}}', "no_text"),
    ('{"id":4,"text":"","lang":"en"}', "accepted"),
    ('{"id":5,"text":"rocket"}', "no_lang"),
    ('{"id":6,"text":null,"lang":"en"}', "text_not_string"),
    ('{"id":7,"text":', "bad_json"),
    ("", "blank"),
    ('{"id":9,"text":"rocket","lang":"EN"}', "not_en"),
    ("  \t{\"id\":10,\"text\":\"x\",\"lang\":\"en\"}\r", "accepted"),
    ("[1, 2]", "not_object"),
    ('{"id":12,"text":5,"lang":"en"}', "text_not_string"),
    ('{"id":13,"text":"x","lang":"en"} trailing', "bad_json"),
    ('{"id":14,"text":"x","lang":"en"}{"id":15}', "bad_json"),
    ('{"id":16,"text":"x","lang":"en"}, {"id":17}', "bad_json"),
    ('{"id":18,"text":"}{","lang":"en","e":[{"a":1}, {"b":2}]}', "accepted"),
]


def payload(i: int, text: str) -> bytes:
    return json.dumps({"id": i, "text": text, "lang": "en"}).encode("utf-8")
