"""Regions, year ranges and status labels shared by all jobs."""

# Brazil's five regions with their states, and the regions' official abbreviations.
REGION_STATES = {
    "Norte": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "Nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Sudeste": ("ES", "MG", "RJ", "SP"),
    "Sul": ("PR", "RS", "SC"),
    "Centro-Oeste": ("DF", "GO", "MS", "MT"),
}
REGION_NAMES = {
    "N": "Norte",
    "NE": "Nordeste",
    "SE": "Sudeste",
    "S": "Sul",
    "CO": "Centro-Oeste",
}
STATE_REGIONS = {
    state: region for region, states in REGION_STATES.items() for state in states
}

# The study covers soy in the Centre-West and the South; two sources have a longer history.
STUDY_STATES = REGION_STATES["Centro-Oeste"] + REGION_STATES["Sul"]
FIRST_YEAR, LAST_YEAR = 2019, 2024
STUDY_YEARS = range(FIRST_YEAR, LAST_YEAR + 1)
REPORT_YEARS = range(2018, LAST_YEAR + 1)
INVENTORY_YEARS = range(1970, LAST_YEAR + 1)

# Status labels the data publishers use for available and unmeasured values.
AVAILABLE = "disponivel"
NOT_CAPTURED = "dados_nao_captados"
