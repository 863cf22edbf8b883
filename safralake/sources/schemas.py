"""Explicit schemas for the twelve raw inputs. Schema inference is never used."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from safralake.domain import INVENTORY_YEARS, STUDY_YEARS

_TEXT = StringType()
_DOUBLE = DoubleType()
_INT = IntegerType()
GEOMETRY_TYPE = ArrayType(ArrayType(ArrayType(ArrayType(_DOUBLE))))

# The columns that identify a row of an emission inventory.
INVENTORY_ID_COLUMNS = (
    "setor_de_emissao",
    "categoria_emissora",
    "sub_categoria_emissora",
    "produto_ou_sistema",
    "detalhamento",
    "recorte",
    "atividade_geral",
    "bioma",
    "emissao_remocao_bunker",
    "gas",
    "municipio",
    "estado",
)


def get_year_columns(years: Iterable[int]) -> list[str]:
    """Return the inventory column names for the given years."""
    return [f"y{year}" for year in years]


def _build_schema(*column_groups: tuple[str, DataType]) -> StructType:
    """Build a schema from pairs of space-separated column names and their shared data type."""
    return StructType(
        [
            StructField(name, data_type)
            for names, data_type in column_groups
            for name in names.split()
        ]
    )


INPUT_SCHEMAS = {
    "crop_report": _build_schema(
        ("arquivo", _TEXT), ("linha", LongType()), ("texto", _TEXT)
    ),
    "soil_carbon": _build_schema(
        ("cd_mun nm_mun sigla_uf sigla_rg", _TEXT),
        ("area_km2", _DOUBLE),
        *((f"carbon_{year}", _DOUBLE) for year in STUDY_YEARS),
    ),
    "emission_inventory": _build_schema(
        ("fonte", _TEXT),
        *(
            (name, _TEXT)
            for name in (*INVENTORY_ID_COLUMNS, *get_year_columns(INVENTORY_YEARS))
        ),
    ),
    "weather_daily": _build_schema(
        ("codigo_wmo uf regiao", _TEXT),
        ("latitude longitude altitude_m", _DOUBLE),
        ("data", DateType()),
        ("precipitacao_total_mm", _DOUBLE),
        ("temperatura_media_c temperatura_maxima_c temperatura_minima_c", _DOUBLE),
        (
            "ponto_orvalho_medio_c umidade_media_pct umidade_max_pct umidade_min_pct",
            _DOUBLE,
        ),
        ("radiacao_total_kj_m2 rajada_maxima_ms velocidade_vento_media_ms", _DOUBLE),
        ("horas_observadas", _INT),
        ("completude_pct", _DOUBLE),
        ("choveu chuva_forte classe_chuva", _TEXT),
        ("temperatura_extrema_alta temperatura_extrema_baixa", _TEXT),
        ("amplitude_termica_c", _DOUBLE),
        (
            "ventania_extrema vento_forte classe_vento umidade_muito_alta umidade_baixa",
            _TEXT,
        ),
        ("radiacao_total_mj_m2", _DOUBLE),
        ("status_dados", _TEXT),
    ),
    "weather_hourly": _build_schema(
        ("codigo_wmo arquivo", _TEXT),
        ("data", DateType()),
        ("hora_utc precipitacao_mm precipitacao_mm_status", _TEXT),
        ("temperatura_c umidade_pct vento_ms", _DOUBLE),
        ("recebido_em", TimestampNTZType()),
    ),
    "station_archives": _build_schema(
        ("caminho", _TEXT),
        ("ano", _INT),
        ("modificado_em", TimestampNTZType()),
        ("conteudo", BinaryType()),
    ),
    "station_day_files": _build_schema(
        ("caminho", _TEXT),
        ("modificado_em", TimestampNTZType()),
        ("conteudo", BinaryType()),
    ),
    "municipal_boundaries": _build_schema(
        ("cd_mun nm_mun sigla_uf nm_regia", _TEXT),
        ("area_km2", _DOUBLE),
        ("geometry", GEOMETRY_TYPE),
    ),
    "municipal_register": _build_schema(
        ("codigo_ibge bioma", _TEXT), ("latitude longitude", _DOUBLE)
    ),
    "land_cover": _build_schema(
        ("codigo_ibge municipio uf", _TEXT),
        ("area_ibge_ha", _DOUBLE),
        ("bioma classe subclasse", _TEXT),
        ("ano", _INT),
        ("area_ha", _DOUBLE),
    ),
    "state_emissions": _build_schema(
        ("uf estado cultura taxa_emissao taxa_ic_inferior taxa_ic_superior", _TEXT),
        (
            "emissao_absoluta emissao_ic_inferior emissao_ic_superior area_conversao",
            _TEXT,
        ),
    ),
    "star_deliveries": _build_schema(("caminho", _TEXT), ("conteudo", BinaryType())),
}
