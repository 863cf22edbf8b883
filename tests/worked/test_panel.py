"""Tests for the municipality dimension, land cover and emission facts, and panel reports."""

import random
from decimal import Decimal

from safralake.plans.insights.slices import Slice
from tests.support import append_input_rows, make_source
from tests.worked.rows import (
    JOBS,
    cover,
    make_crop_line,
    crop_report,
    make_emission_row,
    assert_df_rows,
    soil,
    make_square_municipality,
)

A = 1000001
B = 1000002
C = 1000003
D = 1000004
E = 1000005
MUNICIPALITY_NAMES = {
    A: "São João (PR)",
    B: "Baixo (PR)",
    C: "Campo (MT)",
    1000009: "Fora (SP)",
}


def make_soy_2020_lines(*values: object) -> list[str]:
    return [
        make_crop_line(*municipality, soja2020=value)
        for municipality, value in zip(MUNICIPALITY_NAMES.items(), values)
    ]


PARANA_FIELDS = {
    "uf": "PR",
    "estado": " Paraná ",
    "cultura": "Soja",
    "taxa_emissao": "1.200",
}
TABLES = {
    "crop_report": crop_report(
        planted=make_soy_2020_lines(10, "-", 30),
        tonnes=make_soy_2020_lines(100, 200, 200, 500),
        kg_ha=make_soy_2020_lines(1, 2, 5),
    )
    + crop_report(
        "b.csv",
        tonnes=make_soy_2020_lines(1000),
        value=make_soy_2020_lines("-", "-", 1e13),
    ),
    "municipal_boundaries": [
        make_square_municipality(A, "São João", "PR", 0),
        make_square_municipality(B, "Baixo", "PR", 1),
        make_square_municipality(C, "Campo", "MT", 2),
        make_square_municipality(D, "Gêmeo", "MT", 3),
    ],
    "municipal_register": [{"codigo_ibge": str(A), "bioma": "Pampa", "latitude": 0.0}]
    * 2,
    "soil_carbon": [soil(A, y2020=10), soil(B, y2020=30), soil(1000008)],
    "land_cover": [
        cover(A, "PR", 2019, "Agricultura", 20, bioma="Pampa"),
        cover(A, "PR", 2020, "Cobertura natural", 50, bioma="Pampa"),
        cover(A, "PR", 2020, "Cobertura natural", 50, bioma="Pampa"),
        cover(A, "PR", 2020, "Pastagem", 10, bioma="Cerrado"),
        cover(A, "PR", 2020, None, 0, bioma="Amazônia"),
        cover(B, "PR", 2020, "Agricultura", 40, bioma="Pampa", subclasse="Soja"),
        cover(E, "MT", 2020, "Outros", None, municipio="GEMEO", area_ibge_ha=0.0),
    ],
    "emission_inventory": [
        make_emission_row(municipio="SAO-JOAO", y2020=10),
        make_emission_row(municipio="Baixo", y2020=21),
        make_emission_row(municipio="Baixo", y2020=99, gas="CO2e (t) GTP-AR6"),
        make_emission_row(municipio="Baixo", y2020=100, y2021="dados_nao_captados"),
        make_emission_row(municipio="Campo", estado="MT", y2020=54),
        make_emission_row(municipio="Gêmeo", estado="MT", y2020=7),
        make_emission_row(municipio="Campo", y2020=8),
    ],
    "state_emissions": [
        PARANA_FIELDS | {"taxa_ic_inferior": "-", "emissao_absoluta": "2.345,675"}
    ]
    * 2
    + [PARANA_FIELDS | {"uf": None}, PARANA_FIELDS | {"cultura": "Milho"}],
}


def test_municipality_name_comes_from_highest_priority_source(run):
    assert_df_rows(
        run("municipality_dimension"),
        (A, "São João", "PR", "Sul", 2, 0, None, "Pampa"),
        (B, "Baixo", "PR", "Sul", 2, None, None, None),
        (C, "Campo", "MT", "Centro-Oeste", None, None, None, None),
        (D, "Gêmeo", "MT", "Centro-Oeste", None, None, None, None),
        (E, "GEMEO", "MT", "Centro-Oeste", 0, None, None, None),
    )


def test_coverage_gaps_report_missing_and_unexpected_codes(run):
    missing_by_source = {
        "boundaries": [E],
        "crops": [D, E],
        "soil": [C, D, E],
        "cover": [C, D],
    }
    missing_rows = [
        (name, code, "missing")
        for name, codes in missing_by_source.items()
        for code in codes
    ]
    assert_df_rows(
        run("source_coverage_gaps"), *missing_rows, ("soil", 1000008, "unexpected")
    )


def test_name_resolution_requires_unique_match_within_state(run):
    assert_df_rows(
        run("emission_name_resolution"),
        *[("SAO-JOAO", "PR", "matched", A, 1), ("Baixo", "PR", "matched", B, 3)],
        *[("Campo", "MT", "matched", C, 1), ("Campo", "PR", "unmatched", None, 1)],
        ("Gêmeo", "MT", "ambiguous", None, 1),
    )


def test_cover_fact_deduplicates_rows_and_excludes_biomes_without_area(run):
    assert_df_rows(
        run("cover_fact"),
        (A, 2019, 20, 0, 0, 0, 10, 0, 0, 0, "Pampa", 1),
        (A, 2020, 0, 0, 50, 10, 0, 0, 25, 5, "Cerrado, Pampa", 2),
        (B, 2020, 40, 40, 0, 0, 20, 20, 0, 0, "Pampa", 1),
        (E, 2020, 0, 0, 0, 0, None, None, None, None, None, 0),
    )


def test_land_use_change_is_null_without_previous_row(run):
    assert_df_rows(
        run("land_use_composition"),
        *[
            ("PR", 2019, "Agricultura", 20, 100, None),
            ("PR", 2020, "Agricultura", 40, 40, 20),
        ],
        *[
            ("PR", 2020, "Cobertura natural", 50, 50, None),
            ("PR", 2020, "Pastagem", 10, 10, None),
        ],
        ("MT", 2020, "Outros", 0, None, None),
    )
    medium_soil_df = run("land_use_composition", within=Slice(classe_solo="medio"))
    assert_df_rows(medium_soil_df, ("PR", 2020, "Agricultura", 40, 100, None))


def test_state_estimates_are_deduplicated_and_do_not_fan_out(run):
    amounts = (Decimal("1200.00"), None, None, Decimal("2345.68"), None, None)
    assert_df_rows(
        run("state_emission_fact"), ("PR", "Paraná", "Sul", "Soja", *amounts, None)
    )
    assert_df_rows(
        run("state_emission_context"),
        *[
            ("PR", 2019, "Paraná", 2, None, *amounts),
            ("PR", 2020, "Paraná", 2, 31, *amounts),
        ],
        where="ano < 2021",
    )


def test_opportunity_index_excludes_missing_pillars(run):
    assert_df_rows(
        run("opportunity_index"),
        *[
            (A, 2020, 4, 50),
            (B, 2020, 4, 100 * (0.25 + 0.75 + 1 + 0) / 4),
            (C, 2020, 2, 50),
        ],
        columns="codigo_ibge ano pillars_used score",
    )
    assert_df_rows(
        run("opportunity_index", within=Slice(uf="MT")), (C, 2020, 2, 50, "baixa")
    )


def test_rollup_keeps_null_biome_and_applies_slice_filter(run):
    assert_df_rows(
        run("territory_rollup"),
        ("total", "total", 2020, 5, 3, 40, 500, 50, 85),
        ("biome", "Pampa", 2020, 1, 1, 10, 100, 50, 10),
        ("biome", None, 2020, 4, 2, 30, 400, 0, 75),
        where="ano = 2020 AND level IN ('total', 'biome')",
    )
    south_region_df = run("territory_rollup", within=Slice(regiao="Sul", ano=[2020]))
    assert_df_rows(
        south_region_df,
        ("total", "total", 2020, 2, 2, 10, 300, 50, 31),
        where="level = 'total'",
    )


def test_intensity_is_compared_with_slice_median(run):
    columns = "codigo_ibge intensity typical_intensity near_typical near_typical_pct"
    assert_df_rows(
        run("emission_intensity"),
        *[(A, 0.1, 0.105, True, 200 / 3), (B, 0.105, 0.105, True, 200 / 3)],
        (C, 0.27, 0.105, False, 200 / 3),
        columns=columns,
    )
    single_municipality_df = run("emission_intensity", within=Slice(codigo_ibge=C))
    assert_df_rows(single_municipality_df, (C, 0.27, 0.27, True, 100), columns=columns)


def test_ranks_are_computed_within_slice(run):
    assert_df_rows(
        run("soy_municipal_ranks", within=Slice(uf="PR")),
        *[(A, 2020, 100, 2, 2, 100, None), (B, 2020, 200, 1, 1, 200 / 3, None)],
    )


def test_quadrants_classify_median_value_as_low(run):
    assert_df_rows(
        run("production_emission_quadrants"),
        (A, 2020, 100, 10, 200, 21, "low_production_low_emission"),
        (B, 2020, 200, 21, 200, 21, "low_production_low_emission"),
        (C, 2020, 200, 54, 200, 21, "low_production_high_emission"),
    )


def test_soy_belts_include_producers_at_median(run):
    assert_df_rows(run("soy_belts"), (B, 2020, B, 2, 400), (C, 2020, B, 2, 400))


def test_correlations_drop_nulls_pairwise(run):
    assert_df_rows(
        run("panel_correlations"),
        *[("Sul", "pct_cobertura_natural", 2, -1), ("Sul", "emissao_t", 2, 1)],
        ("Centro-Oeste", "pct_cobertura_natural", 0, None),
        ("Centro-Oeste", "emissao_t", 1, None),
        columns="regiao variable_a n r",
        where="variable_a RLIKE 'pct|emissao' AND variable_b = 'producao_t'",
    )


def test_all_report_pages_apply_same_slice(run):
    scenarios = {"two": Slice(codigo_ibge=[B, C, D], ano=2020), "none": Slice(uf="AM")}
    assert_df_rows(
        run("sliced_report_pages", scenarios=scenarios),
        *[("ranking", str(B), 1), ("ranking", str(C), 1), ("production", "total", 400)],
        *[("production", item, 200) for item in ("Sul", "PR", "Centro-Oeste", "MT")],
        *[
            ("intensity", "total", 0.1875),
            ("intensity", "Sul", 0.105),
            ("intensity", "PR", 0.105),
        ],
        *[("intensity", "Centro-Oeste", 0.27), ("intensity", "MT", 0.27)],
        *[
            ("land_use", "area_agricultura_ha", 40),
            ("land_use", "area_soja_mapbiomas_ha", 40),
        ],
        *[
            ("land_use", "area_cobertura_natural_ha", 0),
            ("land_use", "area_pastagem_ha", 0),
        ],
        *[("reliability", "observado", 0), ("reliability", "interpolado", 0)],
        ("reliability", "sem_dado", 100),
        columns="page item value",
    )


def test_layer_trace_accounts_for_revised_out_of_scope_uncaptured_and_quarantined_rows(
    run,
):
    trace_df = run("soy_layer_trace")
    assert trace_df.count() == 48
    assert_df_rows(
        trace_df,
        ("producao_t", 2020, "raw", 5, 2000, None, None),
        ("producao_t", 2020, "clean", 4, 1000, 1, 50),
        ("producao_t", 2020, "model", 3, 500, 1, 50),
        ("producao_t", 2020, "load", 2, 300, 1, 60),
        ("emissao_t", 2020, "raw", 6, 200, None, None),
        ("emissao_t", 2020, "clean", 5, 100, 1, 50),
        ("emissao_t", 2020, "model", 5, 100, 0, 100),
        ("emissao_t", 2020, "load", 5, 100, 0, 100),
        ("emissao_t", 2024, "load", 0, 0, 0, None),
        where="ano = 2020 OR ano = 2024 AND layer = 'load' AND measure = 'emissao_t'",
    )


def test_carbon_potential_with_tied_biomes_is_independent_of_partitioning(
    spark, tmp_path
):
    # Both biomes total 10 hectares, but summing 100 doubles of 0.1 gives slightly less than 10.
    cover_rows = [
        cover(A, "PR", 2020, str(i), 0.1, bioma="Cerrado") for i in range(100)
    ]
    cover_rows.append(cover(A, "PR", 2020, "Outros", 10, bioma="Pampa"))
    cover_rows.append(
        cover(B, "PR", 2020, "Agricultura", 40, bioma="Cerrado", subclasse="Soja")
    )
    for num_partitions in 1, 3, 7:
        random.Random(num_partitions).shuffle(cover_rows)
        source = make_source(
            tmp_path / str(num_partitions), **TABLES | {"land_cover": []}
        )
        for offset in range(num_partitions):
            append_input_rows(
                tmp_path / str(num_partitions),
                "land_cover",
                cover_rows[offset::num_partitions],
            )
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        assert_df_rows(
            JOBS["soil_carbon_potential"](session, source),
            (A, 2020, "Cerrado", 10, 10, 28, 18, 180, 660),
            (B, 2020, "Cerrado", 40, 30, 28, 0, 0, 0),
            (C, 2020, None, 30, *[None] * 5),
        )
