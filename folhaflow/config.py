"""Fixed vocabulary of the meal-allowance (VA) reports and mapping sheets.

Every literal the cleaning rules depend on lives here, so a job can be
re-aimed at a slightly different report layout by changing one place.
"""

from __future__ import annotations

from dataclasses import dataclass

# Text a spreadsheet reader treats as an empty cell (the default
# missing-value tokens of common spreadsheet readers).
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

# Bucket for records whose work post has no contract.
UNMAPPED = "SEM_CONTRATO"

# File name used when a contract name is empty after cleaning.
NO_NAME = "SEM_NOME"

# Header labels, compared after key normalisation.
NAME_LABEL = "NOME"
TAX_ID_LABEL = "CPF"
POST_LABELS = ("POSTO TRABALHO", "POSTO DE TRABALHO", "POSTO")
BATCH_LABEL = "LOTE"
AMOUNT_LABEL = "VALOR"

# Column names of the required header fields, in the order errors list them.
REQUIRED_FIELDS = ("NOME", "CPF", "POSTO", "VALOR")

# The header must be found among the first rows of the sheet.
HEADER_SEARCH_ROWS = 15

# Footer markers tested on cell 0 (lowercased, not stripped).
FOOTER_PREFIXES = (
    "período", "periodo", "código/mapa", "codigo/mapa",
    "empresa:", "relatório de va", "relatorio de va", "data/hora",
)
PERIOD_PREFIXES = ("período", "periodo")
MAP_CODE_PREFIXES = ("código/mapa", "codigo/mapa")
# Footer markers tested on the batch cell (lowercased).
GRAND_TOTAL_MARKERS = ("total/geral", "total geral")
# Block separators start the name cell; subtotals sit in the batch cell.
SEPARATOR_PREFIX = "posto de trabalho"
SUBTOTAL_MARKER = "subtotal"

# Mapping sheet.
MAPPING_SHEET = "POSTOS"
MAPPING_NAME_LABEL = "nome_easyapp"
MAPPING_CONTRACT_LABEL = "contrato"
MAPPING_REPORT_PREFIX = "MAPA-"

# Tax IDs (CPF) have 11 digits.
TAX_ID_WIDTH = 11

# Rows one worksheet can hold.
MAX_SHEET_ROWS = 1_048_576

# Archive and entry naming.
ARCHIVE_PREFIX = "RELATORIO VA POR CONTRATO "
ENTRY_GAP = "      "  # six spaces between contract and month suffix
SHEET_TITLE_MAX = 31

# Accepted override ranges of an export request.
MIN_YEAR, MAX_YEAR = 2020, 2099


@dataclass(frozen=True)
class ExportStyle:
    """Colours and widths of the per-contract workbook."""

    header_fill: str = "44546A"
    border_color: str = "BFBFBF"
    total_fill: str = "F2F2F2"
    name_width: float = 45
    tax_id_width: float = 16
    post_width: float = 40
    amount_width: float = 16
    amount_format: str = "R$ #,##0.00;[Red]-R$ #,##0.00"
    total_format: str = "R$ #,##0.00"
