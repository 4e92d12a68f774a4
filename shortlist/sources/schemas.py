"""Explicit schemas for the input tables, avoiding the extra pass needed for schema inference."""

APPLICANT_TEXT_COLUMNS = (
    "nome",
    "email",
    "telefone",
    "nivel_ingles",
    "nivel_academico",
    "nivel_profissional",
    "area_atuacao",
    "conhecimentos_tecnicos",
    "cv",
)

JOB_TEXT_COLUMNS = (
    "titulo_vaga",
    "cliente",
    "solicitante_cliente",
    "empresa_divisao",
    "requisitante",
    "analista_responsavel",
    "tipo_contratacao",
    "data_requicisao",
    "limite_contratacao",
    "vaga_sap",
    "objetivo_vaga",
    "prioridade_vaga",
    "origem_vaga",
    "nivel_profissional",
    "nivel_ingles",
    "areas_atuacao",
    "principais_atividades",
    "competencias",
    "observacoes",
    "beneficios_raw",
)

PROSPECT_TEXT_COLUMNS = (
    "nome_candidato",
    "situacao",
    "data_candidatura",
    "ultima_atualizacao",
    "comentario",
    "recrutador",
    "modalidade",
    "titulo_vaga",
)

# Model input features recorded in the feature log, all stored as strings.
LOGGED_FEATURES = (
    "nivel_profissional",
    "nivel_academico",
    "nivel_ingles",
    "area_similarity",
    "emb_cv_pca_0",
    "emb_cv_pca_1",
    "emb_cv_pca_2",
    "emb_vaga_pca_0",
    "emb_vaga_pca_1",
    "vaga_sap",
    "cliente_infrequent",
    "vaga_area",
)


def _string_columns_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} string" for name in names)


SCHEMAS = {
    "export_files": "file_id bigint, kind string, exported_at timestamp, body string",
    "applicants": f"codigo_candidato bigint, {_string_columns_ddl(APPLICANT_TEXT_COLUMNS)}",
    "vagas": f"codigo_vaga bigint, {_string_columns_ddl(JOB_TEXT_COLUMNS)}",
    "prospects": f"codigo_vaga bigint, codigo_candidato bigint, {_string_columns_ddl(PROSPECT_TEXT_COLUMNS)}",
    "cv_vectors": "codigo_candidato bigint, emb_cv array<float>",
    "vaga_vectors": "codigo_vaga bigint, emb_vaga array<float>",
    "model_scores": (
        "score_id bigint, scored_at timestamp, model_type string, dataset string, "
        "codigo_vaga bigint, codigo_candidato bigint, situacao string, score double"
    ),
    "feature_log": f"row_id bigint, logged_at timestamp, origin string, codigo_vaga bigint, {_string_columns_ddl(LOGGED_FEATURES)}",
    "api_requests": (
        "request_id bigint, requested_at timestamp, http_method string, endpoint string, "
        "vaga_id bigint, top_n int, status_code int, duration_seconds double"
    ),
    "status_scores": "situacao string, relevance int",
    "level_orders": "nivel string, ladder string, ordinal int",
    "baseline_profile": (
        "feature string, kind string, mean double, std double, "
        "shares array<struct<category: string, proportion: double>>"
    ),
}
