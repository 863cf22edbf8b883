"""Star schema table definitions, with the names and types that the reporting tool expects."""

from dataclasses import replace

from pyspark.sql.types import (
    ByteType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    VarcharType,
)

from safralake.operators.constraints import Field, Table

_CODE = Field("codigo_ibge", IntegerType(), required=True)
_YEAR = Field("ano", ShortType(), required=True)
_STATE = Field("uf", VarcharType(2), required=True)
_REGION = Field("regiao", VarcharType(20), required=True)

DIM_TEMPO = Table("dim_tempo", ("ano",), (_YEAR,))

DIM_MUNICIPIO = Table(
    "dim_municipio",
    ("codigo_ibge",),
    (
        _CODE,
        Field("municipio", VarcharType(100), required=True),
        _STATE,
        _REGION,
        Field("area_km2", DecimalType(10, 3)),
        Field("latitude", DecimalType(9, 6)),
        Field("longitude", DecimalType(9, 6)),
    ),
)

FATO_SOJA = Table(
    "fato_soja",
    ("codigo_ibge", "ano"),
    (
        _CODE,
        _YEAR,
        Field("area_plantada_ha", DecimalType(12, 2)),
        Field("area_colhida_ha", DecimalType(12, 2)),
        Field("area_nao_colhida_ha", DecimalType(12, 2)),
        Field("aproveitamento_area_pct", DecimalType(6, 2)),
        Field("quantidade_produzida_t", DecimalType(14, 2)),
        Field("rendimento_medio_kg_ha", DecimalType(10, 2)),
        Field("valor_producao_mil_reais", DecimalType(14, 2)),
        Field("carbono_solo_t_ha", DecimalType(8, 2)),
        Field("tem_dado_producao", ByteType(), required=True, default="1"),
    ),
    foreign_key="codigo_ibge",
)

FATO_CLIMA = Table(
    "fato_clima",
    ("codigo_ibge", "ano"),
    (
        _CODE,
        _YEAR,
        Field("precipitacao_anual_mm", DecimalType(8, 2)),
        Field("origem_precipitacao", VarcharType(30)),
        Field("numero_estacoes_observadas_precipitacao", ShortType()),
        Field("numero_estacoes_idw_precipitacao", ShortType()),
        Field("temperatura_media_anual_c", DecimalType(5, 2)),
        Field("origem_temperatura", VarcharType(30)),
        Field("umidade_media_anual_pct", DecimalType(5, 2)),
        Field("origem_umidade", VarcharType(30)),
        Field("score_qualidade_climatica", ByteType()),
        Field("qualidade_climatica_geral", VarcharType(20)),
        Field("tipo_representacao_climatica", VarcharType(30)),
    ),
    foreign_key="codigo_ibge",
)

FATO_COBERTURA = Table(
    "fato_cobertura",
    ("codigo_ibge", "ano"),
    (
        _CODE,
        _YEAR,
        Field("area_agricultura_ha", DecimalType(12, 2)),
        Field("area_soja_mapbiomas_ha", DecimalType(12, 2)),
        Field("area_cobertura_natural_ha", DecimalType(12, 2)),
        Field("area_pastagem_ha", DecimalType(12, 2)),
        Field("pct_agricultura", DecimalType(6, 3)),
        Field("pct_soja_mapbiomas", DecimalType(6, 3)),
        Field("pct_cobertura_natural", DecimalType(6, 3)),
        Field("pct_pastagem", DecimalType(6, 3)),
        Field("biomas_presentes", VarcharType(100)),
        Field("quantidade_biomas", ByteType()),
    ),
    foreign_key="codigo_ibge",
)

FATO_EMISSAO_SOJA = Table(
    "fato_emissao_soja",
    ("id_emissao",),
    (
        Field("id_emissao", LongType(), required=True),
        replace(_CODE, required=False),
        _YEAR,
        Field("metodologia", VarcharType(10), required=True),
        Field("metrica", VarcharType(10), required=True),
        Field("unidade", VarcharType(10), required=True),
        Field("tipo_emissao", VarcharType(20), required=True),
        Field("bioma", VarcharType(30)),
        Field("emissao_t", DecimalType(16, 2)),
    ),
    foreign_key="codigo_ibge",
)

FATO_EMISSAO_ESTADO = Table(
    "fato_emissao_estado",
    ("uf",),
    (
        _STATE,
        Field("estado", VarcharType(30), required=True),
        _REGION,
        Field("cultura", VarcharType(20), required=True),
        Field("taxa_emissao", DecimalType(8, 2)),
        Field("taxa_ic_inferior", DecimalType(8, 2)),
        Field("taxa_ic_superior", DecimalType(8, 2)),
        Field("emissao_absoluta", DecimalType(16, 2)),
        Field("emissao_ic_inferior", DecimalType(16, 2)),
        Field("emissao_ic_superior", DecimalType(16, 2)),
        Field("area_conversao", DecimalType(14, 2)),
    ),
)

# The emission fact aggregated to the grain of the other facts, for reports that join them.
RESUMO_EMISSAO_SOJA = Table(
    "resumo_emissao_soja",
    ("codigo_ibge", "ano", "metodologia", "metrica"),
    (_CODE, *FATO_EMISSAO_SOJA.fields[2:5], Field("emissao_t", DecimalType(26, 2))),
    foreign_key="codigo_ibge",
)

FACTS = (FATO_SOJA, FATO_CLIMA, FATO_COBERTURA, FATO_EMISSAO_SOJA, FATO_EMISSAO_ESTADO)
DELIVERED_TABLES = (DIM_MUNICIPIO, *FACTS)


def with_delivery_key(table: Table) -> Table:
    """Prepend ``entrega`` to the table's columns and key so it can hold multiple deliveries."""
    delivery_field = Field("entrega", VarcharType(255), required=True)
    return replace(
        table, key=("entrega", *table.key), fields=(delivery_field, *table.fields)
    )
