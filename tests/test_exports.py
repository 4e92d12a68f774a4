"""Tests for export ingestion. All personal data and malformed files here are synthetic."""

import json
import os

import pytest
from pyspark.errors import PySparkException
from shortlist.queries import applications, exports, exports_sql
from tests.support import assert_same_rows, at, append_tables, run_sql, to_sorted_tuples


def files(kind, *bodies):
    return [
        {"file_id": file_id, "kind": kind, "exported_at": at(0), "body": body}
        for file_id, body in enumerate(bodies)
    ]


def test_applicant_fields_are_extracted_from_nested_sections(spark, tmp_path):
    record = {
        "infos_basicas": {
            "nome": "\xa0Ana\t",
            "email": "ana@mail.example",
            "telefone": "123",
        },
        "formacao_e_idiomas": {"nivel_ingles": "Básico", "nivel_academico": "Médio"},
        "informacoes_profissionais": {
            "nivel_profissional": "Pleno",
            "area_atuacao": "TI",
            "conhecimentos_tecnicos": "SQL",
        },
        "cv_pt": " a\n b ",
    }
    wrong_types = {
        "infos_basicas": {"nome": 5, "email": None, "telefone": ["1"]},
        "formacao_e_idiomas": "x",
        "cv_pt": {},
    }
    data = append_tables(
        tmp_path,
        export_files=files("applicants", json.dumps({"01": record, "2": wrong_types})),
    )
    assert to_sorted_tuples(exports.ingest_applicants(spark, data)) == [
        (
            1,
            "Ana",
            "ana@mail.example",
            "123",
            "Básico",
            "Médio",
            "Pleno",
            "TI",
            "SQL",
            "a\n b",
        ),
        (2, *[""] * 9),
    ]


def test_job_fields_are_mapped_to_renamed_columns(spark, tmp_path):
    record = {
        "informacoes_basicas": {"limite_esperado_para_contratacao": "01-02-2025"},
        "perfil_vaga": {
            "nivel profissional": "Pleno",
            "nivel_profissional": "ignored",
            "competencia_tecnicas_e_comportamentais": "SQL",
            "demais_observacoes": "remoto",
        },
        "beneficios": {"valor_venda": "1", "valor_compra_2": " 3 "},
    }
    data = append_tables(
        tmp_path, export_files=files("vagas", json.dumps({"1": record, "2": {}}))
    )
    renamed_cols = (
        "limite_contratacao",
        "nivel_profissional",
        "competencias",
        "observacoes",
        "beneficios_raw",
    )
    assert to_sorted_tuples(exports.ingest_vagas(spark, data), *renamed_cols) == [
        ("", "", "", "", "  "),
        ("01-02-2025", "Pleno", "SQL", "remoto", "1  3"),
    ]


@pytest.mark.parametrize(
    "query", [exports.ingest_applicants, exports.ingest_vagas, exports.ingest_prospects]
)
def test_sample_exports_populate_every_flattened_column(spark, small, query):
    table = query(spark, small).toArrow()
    assert all(any(table[name].to_pylist()) for name in table.column_names)


def test_keeps_last_valid_record_and_quarantines_invalid_input(
    spark, tmp_path, workspace
):
    bodies = [
        '{"1": {"cv_pt": "a"}, "001": {"cv_pt": "x", "cv_pt": "b"}, "1": null, "y": {}}',
        '{"1": {"cv_pt": "c"}} junk',
    ]
    data = append_tables(
        tmp_path,
        export_files=files(
            "applicants", *bodies, '{"1": {"cv_pt": NaN}}', '{"1": {},}'
        ),
    )
    assert to_sorted_tuples(exports.ingest_applicants(spark, data), "cv") == [("b",)]
    assert to_sorted_tuples(exports.export_quarantine(spark, data, workspace.root))[
        0
    ] == (0, "applicants", "ok", 4, 1, 1, 1, 1)
    assert to_sorted_tuples(
        workspace.table("quarantine").read(), "file_id", "reason", "key", "content"
    ) == [
        (0, "bad_key", "y", "{}"),
        (0, "bad_record", "1", "null"),
        (1, "malformed", None, bodies[1]),
        (2, "malformed", None, '{"1": {"cv_pt": NaN}}'),
        (3, "malformed", None, '{"1": {},}'),
    ]


def test_field_audit_uses_last_value_of_duplicate_path(spark, tmp_path):
    body = '{"1": {"a.b": null, "a": {"b": 1, "b": "x"}, "c": {}}, "2": {}}'
    data = append_tables(tmp_path, export_files=files("vagas", body))
    assert to_sorted_tuples(exports.export_field_audit(spark, data)) == [
        ("vagas", "a.b", 1, 0, 0, 0, 1)
    ]


def test_duplicate_section_fully_overwrites_earlier_section(spark, tmp_path):
    data = append_tables(
        tmp_path,
        export_files=files(
            "vagas", '{"1": {"s": {"old": 1}, "t": 1, "s": {"new": ""}, "t": {}}}'
        ),
    )
    audit_df = exports.export_field_audit(spark, data)
    assert to_sorted_tuples(audit_df) == [("vagas", "s.new", 0, 1, 0, 0, 0)]
    assert_same_rows(audit_df, run_sql(exports_sql.FIELD_AUDIT, data))


def test_export_exceeding_size_limit_raises(spark, tmp_path):
    data = append_tables(
        tmp_path,
        export_files=files(
            "applicants", json.dumps({"1": {"cv_pt": "x" * (2**27 + 1)}})
        ),
    )
    with pytest.raises(PySparkException, match="too large or too deep"):
        exports.ingest_applicants(spark, data)
