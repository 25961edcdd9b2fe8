"""The field catalog: the 42 profile fields in output order.

Each field has our name, the column name the original report used, the form
label a requester ticks (None when the form has no label for it) and the
source that provides it.  The catalog drives label resolution, which lookups a
request needs, and the column order of every result.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    name: str
    report_column: str
    label: str | None
    source: str
    dtype: str = "string"


# Form label that selects every field.
SELECT_ALL_LABEL = "Selecionar Todas As Colunas"
SELECT_ALL = "*"

# (name, report column, form label, source, type) in output order.  The form
# labels are the exact texts of the request form (case and accents matter).
FIELDS: tuple[Field, ...] = tuple(
    Field(*row)
    for row in [
        ("segment", "grupo", None, "master"),
        ("eotm_class", "classificacao_eotm", "Classificação EOTM", "master"),
        ("churn_risk", "risco_churn", "Risco Churn", "master"),
        ("is_micro", "mei", None, "master"),
        ("is_focus", "grupo_foco", "OG Foco", "master"),
        ("state", "uf", None, "master"),
        ("main_distributor", "distribuidor_principal", "Distribuidor Principal", "master"),
        ("nearest_distributor", "distribuidor_mais_proximo", "Distribuidor Mais Próximo", "master"),
        ("suggested_basket", "cesta_sugerida", "Cesta Sugerida", "suggestions"),
        ("is_registry_active", "ativo_receita", "Ativo Receita", "master"),
        ("mesoregion", "mesorregiao", "Mesorregião", "master"),
        ("city", "municipio", "Município", "master"),
        ("postcode", "cep", None, "master"),
        ("district", "bairro", None, "master"),
        ("address", "endereco_completo", "Endereço Completo", "master"),
        ("sales_region", "regional", None, "registry"),
        ("has_potential_skus", "tem_skus_potenciais", "Tem SKU Potenciais", "master"),
        ("rfm_class", "rfv", None, "master"),
        ("is_cfs_registered", "cadastro_cfs", "Cadastro CFS", "master"),
        ("sub_segment", "sub_grupo", "Sub OG", "master"),
        ("trade_name", "nome_fantasia", "Nome Fantasia", "details"),
        ("legal_name", "razao_social", "Razão Social", "details"),
        ("consultant", "consultor", "Consultor GD Atual", "portfolio"),
        ("portfolio_cluster", "cluster", "Cluster Atual", "portfolio"),
        ("portfolio_tax_id", "carteirizado_atual", "Carteirizado Atual", "portfolio"),
        ("activity", "descricao_cnae", "Descrição CNAE", "registry"),
        ("win_score", "ability_to_win", "Ability To Win", "scores", "double"),
        ("potential_sku_count", "quantidade_skus_potenciais", "Quantidade SKU Potenciais", "scores", "bigint"),
        ("top_seller_90d", "dsr_ultimos_3m", "DSR Principal Últimos 3 Meses", "features"),
        ("top_seller_365d", "dsr_ultimos_12m", "DSR Principal Últimos 12 Meses", "features"),
        ("top_seller_all_time", "dsr_desde_sempre", "DSR Principal Desde Sempre", "features"),
        ("contacts", "contatos", "Contatos", "details"),
        ("volume_90d", "tons_ultimos_3m", "Tons Últimos 3 Meses", "features", "decimal(28,3)"),
        ("volume_365d", "tons_ultimos_12m", "Tons Último 12 Meses", "features", "decimal(28,3)"),
        ("revenue_365d", "fat_ultimos_12m", "Faturamento Últimos 12 Meses", "features", "decimal(28,2)"),
        ("revenue_90d", "fat_ultimos_3m", "Faturamento Últimos 3 Meses", "features", "decimal(28,2)"),
        ("last_purchase_date", "data_ultima_compra_fs", "Data Última Compra FS", "features", "date"),
        ("status", "status_operador_fs", "Status Operador FS", "status"),
        ("churned", "churn", None, "status"),
        ("basket_12m", "cesta_ultimos_12m", "Cesta Últimos 12 Meses", "features"),
        ("basket_3m", "cesta_ultimos_3m", "Cesta Últimos 3 Meses", "features"),
        ("ever_in_portfolio", "carteirizado_historicamente", "Carteirizado Históricamente", "ever"),
    ]
)

FIELD_NAMES: tuple[str, ...] = tuple(f.name for f in FIELDS)
BY_NAME: dict[str, Field] = {f.name: f for f in FIELDS}


def label_map() -> dict[str, str]:
    """Exact form label -> field (the select-all label maps to '*')."""
    m = {f.label: f.name for f in FIELDS if f.label}
    m[SELECT_ALL_LABEL] = SELECT_ALL
    return m


def name_map() -> dict[str, str]:
    """Lower-cased field name or report column -> field."""
    m: dict[str, str] = {}
    for f in FIELDS:
        m.setdefault(f.report_column.lower(), f.name)
        m.setdefault(f.name.lower(), f.name)
    return m


def sources_for(fields) -> set[str]:
    return {BY_NAME[f].source for f in fields}
