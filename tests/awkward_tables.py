"""Small edge-case tables: hot keys, ties, long chains, boundary ids and invalid values.

All data, including the corrupted lines, is synthetic.
"""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
TEXT = pa.string()
DOUBLE = pa.float64()
TOKENS = pa.list_(TEXT)
VECTOR = pa.list_(pa.float32())
TIME = pa.timestamp("us", "UTC")

TABLE_SCHEMAS = {
    "payload_records": {"record_id": LONG, "payload": TEXT, "batch_id": LONG},
    "pilot_records": {"record_id": LONG, "payload": TEXT, "tokens": TOKENS},
    "catalog_sets": {
        "item_id": LONG,
        "tokens": TOKENS,
        "title": TEXT,
        "category_id": LONG,
        "source_name": TEXT,
        "listed_at": TIME,
    },
    "offer_sets": {"offer_id": LONG, "tokens": TOKENS},
    "item_features": {
        "item_id": LONG,
        "feature_id": LONG,
        "weight": DOUBLE,
        "observed_at": TIME,
    },
    "dense_vectors": {"item_id": LONG, "embedding": VECTOR, "label": pa.int32()},
    "probe_vectors": {"probe_id": LONG, "embedding": VECTOR},
    "embeddings": {"vec_id": LONG, "embedding": VECTOR, "label": pa.int32()},
    "documents": {"doc_id": LONG, "text": TEXT},
    "set_lines": {"line_id": LONG, "file_name": TEXT, "line_text": TEXT},
    "vector_lines": {"line_id": LONG, "file_name": TEXT, "line_text": TEXT},
    "item_changes": {
        "change_id": LONG,
        "item_id": LONG,
        "change_kind": TEXT,
        "tokens": TOKENS,
        "changed_at": TIME,
        "received_at": TIME,
    },
    "pair_reviews": {
        "review_id": LONG,
        "item_a": LONG,
        "item_b": LONG,
        "is_match": pa.bool_(),
    },
    "watch_sets": {"watch_id": LONG, "tokens": TOKENS, "min_score": DOUBLE},
    "category_rules": {"category_id": LONG, "min_score": DOUBLE},
}

START_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)
EDGE_CASE_TOKENS = ["", " ", "a ", "A", "é", "é", "￮", "\U0001f600", '","', "コラ"]
EDGE_CASE_TEXTS = [None, "", " ", "?!", "a", "ab", "abc", "abcd", "b"]
EDGE_CASE_TEXTS += ["\U00020000\U00020001 x\U00020002yz"]
EDGE_CASE_SCORES = [None, 0.0, -1.0, 80.0, math.nan, 1.0, 0.55, 0.5, 0.25, 0.75]
EDGE_CASE_LINES = [
    None,
    "",
    "id\ttokens",
    "7",
    "7\t",
    "-8\t1:1",
    "﻿9\t1:1",
    "10\t1:1\t2:1",
    "11\t1:1\n",
    "12\t1:1\r",
    "1234567890123456789\t1:1",
    "13\t1:1",
    "013\t1:1",
    "14\t  1:1   ",
    "15\t1:1 2:1",
    "16\t1:0.1 1:0.2 1:-0.3",
    "17\t1:NaN",
    "18\t1:",
    "18\t1:2",
    "19\t1:1 ",
    "٣\t1:1",
]


def write_tables(base_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet, empty if it has no given rows, and return the directory."""
    for name, columns in TABLE_SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), base_dir / f"{name}.parquet"
        )
    return str(base_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    gen = _TableGenerator(seed)
    choice = gen.choice
    token_lists = gen.token_lists(330)
    item_ids = gen.ids(len(token_lists))
    titles = [gen.text(tokens) for tokens in token_lists]
    tables = {
        "payload_records": [
            (id_, payload, choice([None, 1, 1, 1, 2, 3, -4, id_]))
            for id_, payload in zip(gen.ids(196), gen.payloads(196))
        ],
        "pilot_records": list(
            zip(gen.ids(67), gen.payloads(67), gen.sample(token_lists, 67))
        ),
        "catalog_sets": [
            (
                id_,
                tokens,
                title,
                gen.category(tokens),
                choice([None, *"aaabcA"]),
                gen.moment(40),
            )
            for id_, tokens, title in zip(item_ids, token_lists, titles)
        ],
        "offer_sets": [(id_, gen.varied(choice(token_lists))) for id_ in gen.ids(150)],
        "item_features": gen.observations(item_ids, token_lists),
        "dense_vectors": gen.vectors(150, 48),
        "embeddings": gen.vectors(60, 64),
        "documents": list(zip(item_ids, titles)),
        "set_lines": gen.lines(
            [" ".join(filter(None, tokens or [])) for tokens in token_lists[:90]]
        ),
        "vector_lines": gen.lines([gen.entries() for _ in range(90)]),
        "item_changes": gen.changes(item_ids, token_lists),
        "pair_reviews": [
            (
                id_,
                choice([None, 5, *item_ids]),
                choice(item_ids),
                choice([None, True, False]),
            )
            for id_ in gen.ids(500)
        ],
        "watch_sets": [
            (id_, (choice(token_lists) or [])[:4], choice(EDGE_CASE_SCORES))
            for id_ in gen.ids(30)
        ],
        "category_rules": list(enumerate(reversed(EDGE_CASE_SCORES))),
    }
    probes = tables["dense_vectors"][::2]
    return tables | {"probe_vectors": [(id_, vector) for id_, vector, _ in probes]}


class _TableGenerator(random.Random):
    def ids(self, count: int) -> list[int]:
        ids = [
            -(2**63),
            2**63 - 1,
            2**53 + 1,
            2**53,
            *self.sample(range(-999, 999), count - 4),
        ]
        return self.sample(ids, count)

    def moment(self, num_steps: int) -> datetime | None:
        step = self.randrange(-2, num_steps)
        return (
            None
            if step < 0
            else START_TIME + step * timedelta(minutes=30, microseconds=step % 2)
        )

    def varied(self, tokens: list | None) -> list | None:
        if not tokens or self.random() < 0.4:
            return tokens
        sampled = self.sample(tokens, len(tokens))[self.randrange(2) :]
        return sampled + self.choice(
            [[], [None], sampled[:1], [self.choice(EDGE_CASE_TOKENS)]]
        )

    def token_lists(self, count: int) -> list[list | None]:
        vocab = [f"w{n}" for n in range(40)] + EDGE_CASE_TOKENS
        hot_tokens = ["common", *vocab[:9]]
        lists = [None, [], [None], [""], ["common"], ["common", None]] + [
            hot_tokens
        ] * (count // 3)
        lists += [[f"c{n}" for n in range(start, start + 10)] for start in range(24)]
        lists += [[f"long{n}" for n in range(size)] for size in (55, 100, 400, 500)]
        for template, num_unique in (
            (hot_tokens, 1),
            (hot_tokens[1:], 1),
            (hot_tokens, 3),
            (vocab[20:39], 1),
            (["common"], 1),
        ):
            lists += [
                template + [f"{len(lists)}-{n}-{k}" for k in range(num_unique)]
                for n in range(16)
            ]
        base_lists = [hot_tokens] + [
            ["common", *self.sample(vocab, self.randint(1, 12))] for _ in range(14)
        ]
        lists += [
            self.varied(self.choice(base_lists)) for _ in range(count - len(lists))
        ]
        return self.sample(lists, count)

    def category(self, tokens: list | None) -> int | None:
        if (
            tokens
            and tokens[0]
            and tokens[0][1:].isdigit()
            and tokens[0].startswith("c")
        ):
            return {"c0": 3, "c12": 2}.get(tokens[0])
        return self.choice([None, None, 1, 1, self.randrange(-1, 11)])

    def text(self, tokens: list | None) -> str | None:
        if not tokens or self.random() < 0.1:
            return self.choice(EDGE_CASE_TEXTS)
        words = [word for word in tokens + tokens[: self.choice([0, 0, 2])] if word]
        return self.choice([str, str.upper])(
            self.choice([" ", ", ", "\t-\n"]).join(words)
        )

    def payloads(self, count: int) -> list[str | None]:
        alphabet = "abé\U0001f600￮"
        base_texts = [
            "".join(self.choices(alphabet, k=size)) for size in (3, 5, 8, 12, 12, 30)
        ]
        long_text = "".join(self.choices(alphabet, k=1_200))
        texts = (
            EDGE_CASE_TEXTS
            + [None, long_text, long_text[1:] + "x", long_text[4:]]
            + [base_texts[3]] * (count // 3)
        )
        while len(texts) < count:
            text = self.choice(base_texts)
            for _ in range(self.randrange(4)):
                pos = self.randrange(len(text) + 1)
                text = (
                    text[:pos]
                    + self.choice(["", *alphabet])
                    + text[pos + self.randrange(2) :]
                )
            texts.append(text)
        return self.sample(texts, count)

    def observations(self, item_ids: list[int], token_lists: list) -> list[tuple]:
        feature_ids, rows = {}, []
        for item_id, tokens in zip(item_ids, token_lists):
            scale = self.choice([1, 1, 1, 2, 0.75, -1])
            weights = self.choice([[1.0], [1.0], [1.0, 0.5, 2.0, -0.25, 0.0]])
            for token in tokens or []:
                feature_id = (
                    feature_ids.setdefault(token, len(feature_ids) - 9)
                    if token
                    else None
                )
                rows.append(
                    (item_id, feature_id, scale * self.choice(weights), self.moment(40))
                )
        for weight in (None, math.nan, math.inf, -math.inf, 0.0):
            rows += [
                (item_id, 1, weight, None)
                for item_id in (self.choice(item_ids), len(rows) + 5_000)
            ]
        return rows + [(9_999, 2, 1.5, None), (9_999, 2, -1.5, None)]

    def vectors(self, count: int, dim: int) -> list[tuple]:
        def add_noise(centroid: list[float], stddev: float) -> list[float]:
            return [value + self.gauss(0, stddev) for value in centroid]

        centroids = [add_noise([0] * dim, 1) for _ in range(12)]
        hot_vector = centroids[0]
        vectors = [
            None,
            [],
            hot_vector[1:],
            [0.0] * dim,
            [-value for value in hot_vector],
        ]
        vectors += [hot_vector] * (count // 3)
        vectors += [
            [invalid, *hot_vector[1:]]
            for invalid in (None, math.nan, math.inf, -math.inf)
        ]
        vectors += [
            [value * 2.0**power for value in hot_vector] for power in (-100, 1, 100)
        ]
        while len(vectors) < count:
            vectors.append(
                add_noise(self.choice(centroids), self.choice([0, 0.2, 0.35, 0.4, 2]))
            )
        labels = self.choices([None, None, 0, 0, 1, -2, 3], k=count)
        return list(zip(self.ids(count), vectors, labels))

    def entries(self) -> str:
        weights = ["1", "1.0", "2.5", "-0.25", "0", "999999999.999999999"]
        return " ".join(
            f"{self.randrange(5):02}:{self.choice(weights)}" for _ in range(4)
        )

    def lines(self, bodies: list[str]) -> list[tuple]:
        texts = EDGE_CASE_LINES + [
            f"{self.randrange(20, 400)}\t{body}" for body in bodies
        ]
        return [
            (n, f"part-{n % 3}.txt", text) for n, text in enumerate(texts + texts[::4])
        ]

    def changes(self, item_ids: list[int], token_lists: list) -> list[tuple]:
        day = timedelta(hours=24)
        microsecond = timedelta(microseconds=1)
        delays = [
            timedelta(0),
            timedelta(minutes=30),
            day / 2,
            day,
            day + microsecond,
            6 * day,
            -microsecond,
        ]
        kinds = ["upsert"] * 9 + ["delete", "delete", "UPSERT", "touch", None]
        changed_item_ids = [None, *item_ids[:70], *range(2_000, 2_030)]
        rows = []
        for change_id in self.ids(260):
            changed_at = self.moment(120)
            received_at = (changed_at or START_TIME) + self.choice(delays)
            tokens = self.varied(self.choice(token_lists))
            item_id = self.choice(changed_item_ids)
            kind = self.choice(kinds)
            rows.append((change_id, item_id, kind, tokens, changed_at, received_at))
        return rows + rows[::7]
