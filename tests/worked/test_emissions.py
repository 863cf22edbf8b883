"""Tests for the emission inventory jobs."""

from tests.support import make_source, collect_sorted_tuples
from tests.worked.rows import JOBS, make_emission_row, assert_df_rows

NOT_CAPTURED_MARKER = "dados_nao_captados"
FOREST_FIELDS = {
    "setor_de_emissao": "Terra",
    "atividade_geral": None,
    "produto_ou_sistema": "Mata",
}
TABLES = {
    "emission_inventory": [
        make_emission_row(y2019=500_000, y2020=1_000_000, y2024=812_500, bioma="Pampa"),
        make_emission_row(y2019=500_000, y2020=1_000_000, y2024=812_500, bioma="Pampa"),
        make_emission_row(
            y2019=1_000_000,
            y2020="x",
            y2024=-375_000,
            estado="MT",
            recorte="Indiretas (a)",
        ),
        make_emission_row(
            y1970=0, y2019=7, y2021=NOT_CAPTURED_MARKER, municipio=None, estado="pr"
        ),
        make_emission_row(
            y2019=5_775_000, fonte="ar2", gas="CO2e (t) GWP-AR2", recorte=None
        ),
        make_emission_row(
            y2019=5_250_007, produto_ou_sistema="Milho", setor_de_emissao=None
        ),
        make_emission_row(y2019=-30, emissao_remocao_bunker="Remoção", **FOREST_FIELDS),
        make_emission_row(y2019=100, **FOREST_FIELDS),
        make_emission_row(y2019=5, emissao_remocao_bunker="Bunker", **FOREST_FIELDS),
    ]
}


def test_quality_profile_reports_counts_per_source(run):
    assert_df_rows(
        run("inventory_quality_profile"), ("ar6", 8, 1, 1, 31), ("ar2", 1, 0, 0, 4)
    )


def test_category_counts_are_case_sensitive(run):
    assert_df_rows(
        run("inventory_category_counts"),
        *[("PR", 6), ("MT", 1), ("pr", 1), ("Pampa", 2), ("Soja", 4), ("Milho", 1)],
        *[("Agricultura", 5), ("Agropecuária", 4), ("Terra", 3)],
        columns="value row_count",
    )


def test_soy_slice_flags_null_and_misspelled_categories_as_unexpected(run):
    assert_df_rows(
        run("soy_slice_categories"),
        *[("gas", "CO2e (t) GWP-AR6", 4, True), ("gas", "CO2e (t) GWP-AR2", 1, True)],
        *[
            ("categoria_emissora", None, 5, False),
            ("sub_categoria_emissora", None, 5, False),
        ],
        *[("recorte", "Diretas", 3, True), ("recorte", "Indiretas (a)", 1, True)],
        *[("recorte", None, 1, False), ("estado", "pr", 1, False)],
        *[("estado", "PR", 3, True), ("estado", "MT", 1, True)],
    )


def test_soy_slice_reports_duplicate_negative_and_uncaptured_values(run):
    assert_df_rows(
        run("soy_slice_findings"),
        ("repeated_rows", None, None, 1),
        ("negative_cells", 2024, None, 1),
        ("uncaptured_rows", None, "pr", 1),
        columns="finding ano estado cases",
        where="cases > 0",
    )


def test_trend_excludes_rows_with_not_captured_marker(run):
    assert_df_rows(
        run("soy_emission_trend"),
        *[(2019, 2e6, None, 0), (2020, 2e6, 0, 0), (2021, 0, -100, -100)],
        *[(2022, 0, None, -100), (2023, 0, None, -100), (2024, 1.25e6, None, -37.5)],
    )


def test_breakdown_excludes_null_label_only_from_its_dimension(run):
    assert_df_rows(
        run("soy_emission_breakdown"),
        *[
            ("PR", 1.625e6, 130),
            ("MT", -375e3, -30),
            ("Pampa", 1.625e6, 100),
            ("Pampa", 0, None),
        ],
        *[("Diretas", 1.625e6, 130), ("Indiretas (a)", -375e3, -30)],
        columns="label emissao_t share_pct",
        where="period = '2024' OR period = '2023' AND dimension = 'bioma'",
    )


def test_top_emitters_distinguish_same_name_municipalities_by_state(run):
    assert_df_rows(
        run("soy_top_emitters"),
        (1, "Alto", "PR", "Alto (PR)", 4.625e6),
        (2, "Alto", "MT", "Alto (MT)", 625e3),
    )


def test_gwp_method_without_rows_has_zero_total(run):
    assert_df_rows(
        run("gwp_method_comparison"),
        *[("AR2", 5.775e6, 10), ("AR4", 0, -100), ("AR5", 0, -100), ("AR6", 5.25e6, 0)],
    )


def test_labels_round_ties_to_even(run):
    assert_df_rows(
        run("soy_emission_labels"),
        ("year_total", "2024", 1.25e6, "1.25M"),
        ("period_change", "2024", -37.5, "-37.5%"),
        ("split_share", "Diretas", 3700 / 42, "88.1%"),
        ("method_total", "AR2", 5.775e6, "5.8M"),
        ("method_total", "AR6", 5.25e6, "5.2M"),
        ("method_gap", "AR2", 10, "10.0%"),
        ("method_gap", "AR6", 0, "0.0%"),
        where="item IN ('2024', 'Diretas', 'AR2', 'AR6')",
    )


def test_tied_crops_are_ranked_by_name(run):
    assert_df_rows(
        run("crop_emission_shares"),
        ("Milho", 5_250_007, 50, 1),
        ("Soja", 5_250_007, 50, 2),
    )


def test_crop_series_is_null_without_rows_and_zero_without_numeric_values(run):
    assert_df_rows(
        run("crop_emission_series"),
        *[(2019, None, 5_250_007, 2_000_007), (2021, None, 0, 0)],
        columns="ano arroz milho soja",
        where="ano IN (2019, 2021)",
    )


def test_sector_totals_include_bunker_fuel_and_exclude_null_sectors(run):
    assert_df_rows(
        run("sector_year_totals"),
        *[
            ("Agropecuária", 2019, 2_000_007),
            ("Terra", 2019, 75),
            (None, 2019, 2_000_082),
        ],
        where="ano = 2019",
    )


def test_net_emissions_keep_null_keys_and_exclude_bunker_fuel(run):
    assert_df_rows(
        run("net_emissions"),
        ("PR", "Alto", "Terra", None, 2019, 100, -30, 70),
        ("pr", None, "Agropecuária", None, 2019, 7, 0, 7),
        where="ano = 2019 AND emissoes_t < 1000",
    )


def test_gas_balance_maps_unknown_state_to_null_region(run):
    balance_df = run("regional_gas_balance").filter("ano = 2019 AND fonte = 'ar6'")
    assert_df_rows(
        balance_df,
        *[("state", "PR", 1e6), ("state", "MT", 1e6), ("state", "pr", 7)],
        *[("region", "Sul", 1e6), ("region", "Centro-Oeste", 1e6), ("region", None, 7)],
        ("total", "total", 2_000_007),
        columns="level place liquidas_t",
        where="setor_de_emissao = 'Agropecuária'",
    )
    assert_df_rows(
        balance_df,
        *[("Terra", 100, -30, 70), (None, 5_250_007, 0, 5_250_007)],
        columns="setor_de_emissao emissoes_t remocoes_t liquidas_t",
        where="level = 'total' AND setor_de_emissao IS DISTINCT FROM 'Agropecuária'",
    )


def test_municipal_trends_exclude_years_without_numeric_values(run):
    trends_df = run("municipal_emission_trends")
    assert_df_rows(
        trends_df, ("Alto", "MT", 2, 312_500, -275_000, -1), where="years < 3"
    )


def test_correlation_is_symmetric_and_null_for_constant_changes(spark, tmp_path):
    indexed_years = list(enumerate(range(1970, 2025)))
    rows = [
        make_emission_row(
            **{f"y{year}": f"{1000 + i / 10:.1f}" for i, year in indexed_years}
        ),
        make_emission_row(
            produto_ou_sistema="Milho",
            **{f"y{year}": i * i % 7 / 3 for i, year in indexed_years},
        ),
    ]
    source = make_source(tmp_path, emission_inventory=rows)
    maize, maize_soy, soy_maize, soy = collect_sorted_tuples(
        JOBS["crop_emission_correlation"](spark, source)
    )
    assert maize_soy[2:] == soy_maize[2:] and maize_soy[3] is soy[3] is None
    assert [round(r, 12) for r in (*maize[2:], soy[2])] == [1, 1, 1]
