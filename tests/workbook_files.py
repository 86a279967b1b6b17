"""Helpers for building minimal XLSX test files from raw XML."""

import zipfile
from pathlib import Path
from xml.sax.saxutils import escape

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)


def build_text_rows_xml(*rows: tuple) -> str:
    """Build worksheet row XML using inline strings, without cell references."""
    format_cell = '<c t="inlineStr"><is><t>{}</t></is></c>'.format
    return "".join(
        "<row>"
        + "".join("<c/>" if v is None else format_cell(escape(str(v))) for v in row)
        + "</row>"
        for row in rows
    )


def write_workbook(path: Path, sheets: dict[str, str], **parts: str) -> None:
    """Write an XLSX workbook from a mapping of sheet names to row XML.

    Each keyword argument in `parts` supplies the inner XML of an additional part, such as styles.
    """
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    rels_xml = "".join(
        f'<Relationship Id="r{i}" Target="s{i}.xml"/>' for i in range(len(sheets))
    )
    with zipfile.ZipFile(path, "w") as archive:
        workbook_xml = f"<workbook {SPREADSHEET_XMLNS} {RELATIONSHIPS_XMLNS}><sheets>{sheets_xml}</sheets></workbook>"
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        for i, rows_xml in enumerate(sheets.values()):
            worksheet_xml = f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
            archive.writestr(f"xl/s{i}.xml", worksheet_xml)
        for name, xml in parts.items():
            archive.writestr(
                f"xl/{name}.xml", f"<part {SPREADSHEET_XMLNS}>{xml}</part>"
            )
