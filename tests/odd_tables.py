"""Small input tables made up mostly of edge cases. All data, including the malformed files, is synthetic."""

from __future__ import annotations

import json
from math import inf, nan
from random import Random
from shortlist.sources.schemas import LOGGED_FEATURES
from tests.support import at

HOT_JOB, HOT_CANDIDATE = 7, 3
JOB_IDS = [*range(1, 40), 0, -5, 2**40]
CANDIDATE_IDS = [*range(1, 120), 2**50]

STATUS_SCORES = {
    "Recusado": 0,
    "Inscrito": 1,
    "Entrevista Técnica": 2,
    "Aprovado": 3,
    "Contratado": 5,
}
LEVEL_ORDERS = {
    "profissional": ["Júnior", "Pleno", "Sênior"],
    "academico": ["Médio", "Superior"],
    "ingles": ["Básico", "Fluente"],
}

TEXTS = [None, "", " ", "\xa0a\t", "Indefinido", "nan"]
TEXTS += [
    "ação",
    "ac\N{COMBINING CEDILLA}a\N{COMBINING TILDE}o",
    "😀 dados e nuvem",
    "～",
    "x\ny z" * 9,
]
AREAS = [
    *TEXTS,
    "-",
    "TI - SAP-",
    "ti_sap",
    "_TI\u2003-\u2003Web_",
    "NaN",
    "INDEFINIDO",
    "Gestão, Vendas - " * 6,
]
LEVELS = [
    None,
    "",
    "pleno",
    " Pleno",
    *(level for ordered_levels in LEVEL_ORDERS.values() for level in ordered_levels),
]
STATUSES = [None, "", "APROVADO", "Aprovado ", *STATUS_SCORES, *STATUS_SCORES]
DATES = [
    None,
    "",
    "00-00-0000",
    "01-01-0000",
    "29-02-2023",
    "29-02-1500",
    "2024-01-05",
    "5-1-2024",
    "01-02-2024\n",
]
DATES += ["29-02-2024", "31-12-2026", "01-01-2015", "10-10-1582"] * 3
NUMBERS = [None, "", "nan", "inf", "0,25", " 1", "1\n", "1e3", ".5", "5.", "+1", "٣"]
NUMBERS += ["-0", "0.0", "-999", "1.0", "1", "0"]


def _get_value_choices(column: str) -> list[str | None]:
    if column.startswith(("data_", "ultima_", "limite_")):
        return DATES
    if column.startswith("nivel_"):
        return LEVELS
    choices_by_column = {
        "situacao": STATUSES,
        "vaga_sap": [None, "Sim", "sIM", " sim", "sim\n", "Não"],
    }
    skewed_texts = [*TEXTS, *["😀", "～"] * 8]
    choices_by_column |= {
        "cliente": skewed_texts,
        "recrutador": skewed_texts,
        "area_atuacao": AREAS,
        "areas_atuacao": AREAS,
    }
    return choices_by_column.get(column, TEXTS)


def _random_text_fields(rng: Random, columns: tuple[str, ...]) -> dict:
    return {column: rng.choice(_get_value_choices(column)) for column in columns}


def _random_job_id(rng: Random) -> int:
    return HOT_JOB if rng.random() < 1 / 3 else rng.choice([*JOB_IDS, 900, 901])


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = [*rows, *rng.choices(rows, k=len(rows) // 5), *[rows[0]] * 40]
    rng.shuffle(rows)
    return rows


def _random_vector(rng: Random) -> list | None:
    valid_vector = [rng.gauss(0, 3) for _ in range(384)]
    invalid_vectors = [
        None,
        [],
        valid_vector[:128],
        [0.0] * 384,
        *([*valid_vector[1:], value] for value in (nan, inf, -inf, None)),
    ]
    return rng.choice([*invalid_vectors, *[valid_vector] * 16])


def _random_record(rng: Random, paths: list[str]) -> dict:
    record: dict = {}
    for path in rng.sample(paths, len(paths) * 3 // 4):
        *sections, field = path.split(".")
        target = record.setdefault(sections[0], {}) if sections else record
        target[field] = rng.choice(
            [
                *TEXTS,
                "\u3000Sim\u2028",
                "5",
                '{"a": 1}',
                5,
                0.5,
                True,
                [],
                ["x"],
                {"nome": "x"},
            ]
        )
    if record and rng.random() < 0.3:
        record[rng.choice(list(record))] = rng.choice([None, [], "texto", 3, {}])
    return record


def _generate_model_scores(rng: Random) -> list[dict]:
    rows = [
        {
            "score_id": score_id,
            "scored_at": at(rng.randrange(5) * 299.9999),
            "model_type": rng.choice(["pointwise", "listwise"]),
            "dataset": rng.choice(["validation", "test"]),
            "codigo_vaga": _random_job_id(rng),
            "codigo_candidato": rng.randrange(105, 135),
            "situacao": rng.choice(STATUSES),
            "score": rng.choice(
                [
                    None,
                    nan,
                    inf,
                    -inf,
                    0.0,
                    -0.0,
                    0.0625,
                    1000.0,
                    *[rng.randrange(-40, 40) / 16] * 12,
                ]
            ),
        }
        for score_id in rng.sample(range(10**6), 700)
    ]
    singleton_group_row = {
        **rows[0],
        "score_id": -1,
        "model_type": "lonely",
        "score": 1.0,
    }
    return _with_duplicates(rng, [*rows, singleton_group_row])


def _generate_feature_log(rng: Random) -> list[dict]:
    rows = [
        {
            "row_id": row_id,
            "logged_at": at(rng.choice([-0.000001, 0, 86399.9, 86400, 200000])),
            "origin": rng.choice(["train", "production", "production", "replay"]),
            "codigo_vaga": _random_job_id(rng),
            **{
                name: rng.choice([*NUMBERS, *[f"{rng.gauss(0, 1):.2f}"] * 60])
                for name in LOGGED_FEATURES
            },
            "nivel_academico": rng.choice([None, "Superior"]),
            "emb_vaga_pca_1": None,
            "vaga_sap": rng.choice([None, "", "0", "0.0", "1", "1.0", "1.0.0", "-0"]),
            "vaga_area": rng.choice(TEXTS),
        }
        for row_id in range(500)
    ]
    return _with_duplicates(rng, rows)


def _build_baseline_profile() -> list[dict]:
    normal_params = {
        "nivel_profissional": (0.0, 1.0),
        "nivel_academico": (0.0, 1.0),
        "nivel_ingles": (0.2, 0.9),
        "area_similarity": (nan, 1.0),
        "emb_cv_pca_0": (0.0, 0.0),
        "emb_cv_pca_1": (0.0, inf),
        "emb_vaga_pca_1": (None, None),
        "unlogged": (0.0, 1.0),
    }
    category_shares = {
        "vaga_sap": {"0": 0.55, "1": 0.45},
        "vaga_area": {"": 0.3, "nan": 0.3, "ação": 0.3, "never seen": 0.1, " ": 0.0},
        "cliente_infrequent": {"0": 1.0, "1": 0.0},
        "emb_cv_pca_2": {"a": 0.5, "b": 0.5},
    }
    share_records = {
        name: [{"category": c, "proportion": p} for c, p in shares.items()]
        for name, shares in category_shares.items()
    }
    return [
        *(
            {"feature": name, "kind": "numerical", "mean": mean, "std": std}
            for name, (mean, std) in normal_params.items()
        ),
        *(
            {"feature": name, "kind": "categorical", "shares": shares}
            for name, shares in share_records.items()
        ),
        {"feature": "emb_vaga_pca_0", "kind": "categorical"},
    ]


def _generate_api_requests(rng: Random) -> list[dict]:
    endpoints = [
        "/v1/recommend_ranked",
        "/v1/predict",
        "/v1/predict/",
        "/metrics",
        "/Metrics",
        "/favicon.ico",
        "",
    ]
    rows = [
        {
            "request_id": request_id,
            "requested_at": at(
                rng.choice([-0.000001, 0, 299.999999, 300, 6000, rng.uniform(0, 1500)])
            ),
            "http_method": rng.choice(["GET", "GET", "get"]),
            "endpoint": rng.choice(endpoints),
            "vaga_id": rng.choice([None, _random_job_id(rng), _random_job_id(rng)]),
            "top_n": rng.choice([None, -1, 0, 1, 3, 10_000, 2**31 - 1]),
            "duration_seconds": rng.choice(
                [
                    None,
                    nan,
                    inf,
                    -1.0,
                    -0.0,
                    0.005,
                    1.0,
                    30.0,
                    *[rng.expovariate(2)] * 20,
                ]
            ),
        }
        for request_id in range(500)
    ]
    null_duration_row = {
        **rows[0],
        "request_id": -1,
        "requested_at": at(4000),
        "endpoint": "/health",
        "duration_seconds": None,
    }
    return _with_duplicates(rng, [*rows, null_duration_row])
