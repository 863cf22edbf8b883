"""Helpers for building input rows and asserting expected results."""

from datetime import date

from pyspark.sql import DataFrame

from safralake.catalog import all_jobs
from safralake.plans.crops.reports import BLOCK_MEASURES
from tests.support import assert_rows_equal

JOBS = all_jobs()
MEASURES_BY_ALIAS = dict(
    zip(["planted", "harvested", "tonnes", "kg_ha", "value"], BLOCK_MEASURES)
)


def assert_df_rows(
    df: DataFrame, *expected: tuple, columns: str = "", where: str = "TRUE"
) -> None:
    """Assert that the rows matching ``where`` equal ``expected``, ignoring order.

    ``columns`` is a whitespace-separated list of columns to compare and defaults to all of them.
    """
    actual = df.filter(where).select(*(columns.split() or df.columns)).collect()

    def normalize_row(row: tuple) -> dict:
        return {
            i: float(value) if type(value) is int else value
            for i, value in enumerate(row)
        }

    assert_rows_equal(
        list(map(normalize_row, actual)), list(map(normalize_row, expected))
    )


def make_crop_line(code: int, label: str, **cells: object) -> str:
    """Build a crop report line from cells named like ``soja2020``; omitted cells default to ``-``."""
    cell_names = [
        f"{crop}{year}" for year in range(2018, 2025) for crop in ("cana", "soja")
    ]
    return ";".join(
        [str(code), label, *(str(cells.get(name, "-")) for name in cell_names)]
    )


def crop_report(file_name: str = "a.csv", **blocks: list[str]) -> list[dict]:
    lines = []
    for measure, rows in blocks.items():
        lines += [f'"Variável - {MEASURES_BY_ALIAS[measure]}"', *rows]
    return [
        {"arquivo": file_name, "linha": n, "texto": line}
        for n, line in enumerate(lines)
    ]


def soil(
    code: int,
    state: str | None = "PR",
    region: str | None = "S",
    **carbon_by_year: float,
) -> dict:
    municipality = {
        "cd_mun": str(code),
        "nm_mun": f"M{code}",
        "sigla_uf": state,
        "sigla_rg": region,
    }
    return municipality | {
        f"carbon_{year[1:]}": value for year, value in carbon_by_year.items()
    }


def make_emission_row(**overrides: object) -> dict:
    """Build an emission row, defaulting to direct soy emissions from the latest inventory."""
    defaults = {
        "fonte": "ar6",
        "gas": "CO2e (t) GWP-AR6",
        "setor_de_emissao": "Agropecuária",
        "atividade_geral": "Agricultura",
        "produto_ou_sistema": "Soja",
        "recorte": "Diretas",
        "emissao_remocao_bunker": "Emissão",
        "municipio": "Alto",
        "estado": "PR",
    }
    return defaults | {
        name: None if value is None else str(value) for name, value in overrides.items()
    }


def make_square_municipality(
    code: int, name: str, state: str, west: float, south: float = -0.5
) -> dict:
    """Build a municipal boundary row whose geometry is a one-degree square."""
    vertices = [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]
    ring = [[west + x, south + y] for x, y in vertices]
    return {
        "cd_mun": str(code),
        "nm_mun": name,
        "sigla_uf": state,
        "geometry": [[ring]],
    }


def make_station_day(
    station: str | None, day: date | None, longitude: float | None, **overrides
) -> dict:
    """Build a daily weather row for a station on the equator whose declared state is Paraná."""
    location = {"uf": "PR", "regiao": "S", "latitude": 0.0, "longitude": longitude}
    columns_by_alias = {
        "rain": "precipitacao_total_mm",
        "warmth": "temperatura_media_c",
        "humidity": "umidade_media_pct",
    }
    readings = {
        columns_by_alias.get(name, name): value for name, value in overrides.items()
    }
    return {"codigo_wmo": station, "data": day} | location | readings


def cover(
    code: int,
    state: str,
    year: int,
    cover_class: str | None,
    hectares: float | None,
    **overrides,
) -> dict:
    base_row = {
        "codigo_ibge": str(code),
        "municipio": f"COVER {code}",
        "uf": state,
        "ano": year,
    }
    return (
        base_row
        | {"classe": cover_class, "area_ha": hectares, "area_ibge_ha": 200.0}
        | overrides
    )
