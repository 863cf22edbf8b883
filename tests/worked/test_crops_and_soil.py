"""Test the crop report jobs, the soil carbon jobs and the jobs that join the two."""

from tests.worked.rows import make_crop_line, crop_report, assert_df_rows, soil

A, B, C, D = 1000001, 1000002, 1000003, 1000004
TABLES = {
    "crop_report": crop_report(
        planted=[
            make_crop_line(A, "Alto (PR)", soja2019=10, soja2020=20, cana2020=4),
            make_crop_line(B, "Baixo (MT)", soja2020=0),
            make_crop_line(D, "Dunas (PR)", soja2020=5),
        ],
        harvested=[
            make_crop_line(A, "Alto (PR)", soja2020=16, cana2020=5),
            make_crop_line(B, "Baixo (MT)", soja2020=0),
        ],
        tonnes=[
            make_crop_line(A, "Alto (PR)", soja2019=32, soja2020=48),
            make_crop_line(B, "Baixo (MT)", soja2019=0, soja2020=48),
            make_crop_line(C, "Campo (ZZ)", soja2020=24),
        ],
        kg_ha=[
            make_crop_line(A, "Alto (PR)", soja2020=2500),
            make_crop_line(B, "Baixo (MT)", soja2020="X"),
            make_crop_line(C, "Campo (ZZ)", soja2020="12,5"),
            make_crop_line(D, "Dunas (PR)", soja2020=" X "),
        ],
    )
    + crop_report(
        "b.csv",
        tonnes=[make_crop_line(A, "ALTO (PR)", soja2019=8), " Fonte: Área colhida "],
    ),
    "soil_carbon": [
        soil(A, y2019=50, y2020=40, y2024=50.5),
        soil(A, y2019=50, y2020=60, y2024=50.5),
        soil(B, "MT", "CO", y2019=40, y2020=20, y2024=30),
        soil(D, y2019=0, y2024=-2),
        soil(1000005, "RS", None, y2019=10, y2024=20),
    ],
}


def test_report_cells_keep_raw_text_and_block_measure(run):
    assert_df_rows(
        run("crop_report_cells"),
        (12, "rendimento_medio_kg_ha", "2500", 2500),
        (13, "rendimento_medio_kg_ha", "X", None),
        (14, "rendimento_medio_kg_ha", "12,5", None),
        (15, "rendimento_medio_kg_ha", "X", None),
        columns="linha variavel valor_texto valor",
        where="linha > 10 AND valor_texto != '-'",
    )


def test_flat_read_skips_five_lines_and_parses_decimal_commas(run):
    assert_df_rows(
        run("crop_report_flat_read"),
        *[(5, 16), (6, 0), (7, None), (8, 48), (9, 48), (10, 24)],
        *[(11, None), (12, 2500), (13, None), (14, 12.5), (15, None)],
        columns="linha valor",
        where="ano = 2020 AND cultura = 'soja'",
    )


def test_footnote_mentioning_measure_does_not_start_block(run):
    assert_df_rows(
        run("crop_report_markers"),
        ("b.csv", 0, '"Variável - Quantidade produzida"', True, 3),
        ("b.csv", 2, "Fonte: Área colhida", False, 3),
        where="arquivo = 'b.csv'",
    )


def test_bad_tokens_are_numbered_by_first_appearance(run):
    assert_df_rows(
        run("crop_bad_tokens"), ("soja", 2020, "X", 1, 2), ("soja", 2020, "12,5", 2, 1)
    )


def test_value_checks_count_harvested_area_above_planted_area(run):
    assert_df_rows(
        run("crop_value_checks"),
        ("cana", "aproveitamento_area_pct", 0, 0, 0, 1, 1),
        ("cana", "quantidade_produzida_t", 1, 0, 0, 0, None),
        ("soja", "aproveitamento_area_pct", 6, 0, 0, 1, 0),
        ("soja", "quantidade_produzida_t", 1, 0, 1, 5, None),
        where="measure RLIKE 'aproveitamento|quantidade'",
    )


def test_anomalies_require_area_and_reported_yield(run):
    row = (1, str(A), "Alto", "PR", 2020, "soja", 3000)
    assert_df_rows(
        run("crop_anomaly_leaders"), ("yield_gap", *row, 20), ("unharvested", *row, 4)
    )


def test_rollup_includes_unknown_state_in_total_but_not_in_regions(run):
    assert_df_rows(
        run("crop_production_rollup"),
        ("total", None, None, 120, 4, 100),
        ("region", "Sul", None, 48, 2, 40),
        ("region", "Centro-Oeste", None, 48, 1, 40),
        ("state", "Sul", "PR", 48, 2, 40),
        ("state", "Centro-Oeste", "MT", 48, 1, 40),
        ("state", None, "ZZ", 24, 1, 20),
        columns="level regiao uf producao_t municipalities share_pct",
        where="ano = 2020 AND cultura = 'soja'",
    )


def test_top_producers_rank_name_variants_separately(run):
    assert_df_rows(
        run("crop_top_producers"),
        *[(1, None, "PR", 88), (2, None, "MT", 48), (3, None, "ZZ", 24)],
        *[(1, "Alto", "PR", 80), (2, "Baixo", "MT", 48), (3, "Campo", "ZZ", 24)],
        *[(4, "ALTO", "PR", 8), (5, "Dunas", "PR", 0)],
        columns="position municipio uf producao_t",
        where="cultura = 'soja'",
    )


def test_harvested_share_uses_only_years_with_both_areas(run):
    assert_df_rows(
        run("soy_harvest_leaders", k=2),
        (1, str(A), "Alto", "PR", 80, 20, 16, 80),
        (2, str(B), "Baixo", "MT", 48, 0, 0, None),
    )


def test_crop_fact_merges_name_variants_and_keeps_zero_values(run):
    assert_df_rows(
        run("crop_fact"),
        (A, 2019, 10, None, None, None, 32, None, None, 50, 1),
        (A, 2020, 20, 16, 4, 80, 48, 2500, None, 50, 1),
        (B, 2019, None, None, None, None, 0, None, None, 40, 1),
        (B, 2020, 0, 0, 0, None, 48, None, None, 20, 1),
        (D, 2020, 5, None, None, None, None, None, None, None, 0),
    )


def test_tied_producers_share_a_rank(run):
    assert_df_rows(
        run("soy_municipal_ranks"),
        (A, 2019, 32, 1, None, 100, None),
        (B, 2019, 0, 2, None, 100, None),
        (A, 2020, 48, 1, 1, 100, 50),
        (B, 2020, 48, 1, None, 100, None),
    )


def test_region_comparison_uses_weighted_yield(run):
    assert_df_rows(
        run("soy_region_comparison"),
        ("Sul", 2019, 1, 32, None, 100, None),
        ("Sul", 2020, 1, 48, 3000, 50, 50),
        ("Centro-Oeste", 2019, 0, 0, None, 0, None),
        ("Centro-Oeste", 2020, 1, 48, None, 50, None),
    )


def test_top_tercile_is_empty_with_two_carbon_values(run):
    assert_df_rows(
        run("production_by_soil_class"),
        (2020, "baixo", 1, 0, 48, None, 20),
        (2020, "medio", 1, 20, 48, 2500, 50),
        (2020, "sem_dado", 1, 5, 0, None, None),
        where="ano = 2020",
    )


def test_crop_soil_join_covers_both_crops_and_all_states(run, spark, tmp_path):
    assert_df_rows(
        run("crop_soil_base", output=tmp_path),
        ("ALTO", "Sul", 2019, "soja", 32, 50, "disponivel", "medio"),
        ("Alto", "Sul", 2020, "soja", 48, 50, "disponivel", "medio"),
        ("Alto", "Sul", 2020, "cana", None, 50, "disponivel", "baixo"),
        ("Baixo", "Centro-Oeste", 2019, "soja", 0, 40, "disponivel", "baixo"),
        ("Baixo", "Centro-Oeste", 2020, "soja", 48, 20, "disponivel", "baixo"),
        ("Campo", None, 2020, "soja", 24, None, "sem_correspondencia", "sem_dado"),
        ("Dunas", "Sul", 2020, "soja", None, None, "dados_nao_captados", "sem_dado"),
        columns="""municipio regiao ano cultura quantidade_produzida_t carbono_solo_t_ha
            status_solo classe_solo""",
    )
    unmatched_df = spark.read.parquet(f"{tmp_path}/one_sided_codes")
    assert_df_rows(unmatched_df, (str(C), "crops"), ("1000005", "soil"))
    totals_df = spark.read.parquet(f"{tmp_path}/by_soil_class")
    assert_df_rows(
        totals_df,
        ("cana", 2020, "Sul", "PR", "baixo", 4, None),
        where="cultura = 'cana'",
    )
    assert (tmp_path / "crop_soil/cultura=cana/ano=2020").is_dir()


def test_one_percent_change_is_stable_and_zero_baseline_is_not_calculable(run):
    assert_df_rows(
        run("soil_change_classes").drop("municipio"),
        (str(A), "PR", "Sul", 50, 50.5, 0.5, 1, "estavel"),
        (str(B), "MT", "Centro-Oeste", 40, 30, -10, -25, "reducao"),
        (str(D), "PR", "Sul", 0, -2, -2, None, "nao_calculavel"),
    )


def test_top_gains_and_losses_overlap_on_small_input(run):
    assert_df_rows(
        run("soil_change_extremes"),
        *[("gains", 1, 1), ("gains", 2, -25), ("losses", 1, -25), ("losses", 2, 1)],
        columns="list_name position variacao_pct",
    )


def test_change_summary_means_ignore_nulls_per_column(run):
    assert_df_rows(
        run("soil_change_summary"),
        ("regiao", "Sul", 2, 200 / 3, 25, 24.25, -0.75, 1),
        ("classe", "nao_calculavel", 1, 100 / 3, 0, -2, -2, None),
        where="label IN ('Sul', 'nao_calculavel')",
    )


def test_carbon_means_keep_all_null_groups(run):
    assert_df_rows(
        run("soil_carbon_means"),
        ("year", 2019, None, None, 30, 5),
        ("year", 2021, None, None, None, 0),
        ("state", None, "Sul", "PR", 299 / 8, 8),
        ("state", None, "Centro-Oeste", "MT", 30, 3),
        where="level = 'state' OR level = 'year' AND ano IN (2019, 2021)",
    )


def test_soil_checks_report_missing_years_and_anomalous_values(run):
    assert_df_rows(
        run("soil_missing_years"),
        (3, "2021,2022,2023"),
        (4, "2020,2021,2022,2023"),
        columns="missing_years years",
        where="uf = 'PR'",
    )
    assert_df_rows(
        run("soil_value_checks"),
        *[(2019, 0, 0, 1, 4, 0), (2020, 2, 0, 0, 3, 0), (2024, 0, 1, 0, 4, 0)],
        where="missing < 5",
    )


def test_layer_expectations_count_violations_per_rule(run):
    assert_df_rows(
        run("layer_expectations"),
        ("crop", "keys_filled", 1, False),
        ("crop", "non_negative", 0, True),
        ("crop", "unique_key", 1, False),
        ("crop", "year_bounds", 1, False),
        ("crop", "crop_set", 0, True),
        ("soil", "keys_filled", 6, False),
        ("soil", "non_negative", 1, False),
        ("soil", "unique_key", 6, False),
        ("soil", "year_bounds", 0, True),
        ("soil", "state_count", 24, False),
        ("soil", "region_count", 3, False),
    )


def test_measure_summaries_handle_two_one_and_no_values(run):
    assert_df_rows(
        run("measure_summaries"),
        (
            "variacao_pct",
            2,
            -12,
            338**0.5,
            -25,
            -22.4,
            -18.5,
            -12,
            -5.5,
            -1.6,
            -0.3,
            0.74,
            1,
        ),
        ("rendimento_medio_kg_ha", 1, 2500, None, *[2500] * 9),
        ("precipitacao_total_mm", 0, *[None] * 11),
        where="measure RLIKE 'variacao_pct|rendimento|precipitacao'",
    )
