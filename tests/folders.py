"""Sample input files and helpers for inspecting job output."""

from pathlib import Path

# Two days of synthetic sales. On day two, T2 is resent still incomplete and T3 is resent complete.
SAMPLE_FILES = {
    "Sales_Landing/SalesDump_01032024/dump.dat": [
        "T1|K1|2|W1|2024-02-27||EUR",
        "T2|K1||W2|2024-02-27||EUR",
        "T3|K2|5||2024-02-28 09:30:00||USD",
        "T4|K2||W1|2024-02-28||USD",
    ],
    "Sales_Landing/SalesDump_02032024/dump.dat": [
        "T2|K2|4||2024-02-27||USD",
        "T3|K2|8|W2|2024-02-28 09:30:00||USD",
        "T5|K1||W1|2024-03-01||EUR",
    ],
    "Products/products.dat": [
        "Product_ID|Product_Name|Product_Price|Product_Price_Currency|Product_updated_date",
        'K1|"Kettle | 2 l"|45|EUR|2024-01-05',
        "K2|Baker's Tray,  Large|12|USD|2024-01-05",
    ],
    "Vendors/vendors.dat": [
        "W1|Harbour Stores|1 Quay|Porto|North|Portugal|04000|2024-01-01 08:00:00",
        "W2|Hill Market|2 Rise|Reno|Nevada|US|89501|2024-01-01 08:00:00",
    ],
    "Product_Updates/march.dat": [
        "Product_ID|Product_Name|Product_Price|Product_Price_Currency|Product_updated_date",
        "K2|Baker's Tray|15|USD|2024-02-20",
    ],
    "Vendor_Updates/march.dat": [
        "W2|Hill Market|9 Top|Reno|Nevada|US|89502|2024-02-20 08:00:00"
    ],
    "USD_Rates/rates.dat": ["US Dollar|USD|1|2024-03-20", "Euro|EUR|0.92|2024-03-20"],
}


def write_sample_files(root: str) -> None:
    for relative_path, lines in SAMPLE_FILES.items():
        write_lines(root, relative_path, lines)


def write_lines(root: str, relative_path: str, lines: list[str]) -> None:
    path = Path(root, relative_path)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n")


def read_headers_and_lines(root: str, folder: str) -> tuple[set[str], list[str]]:
    """Return the distinct headers and the sorted data lines of the part files in ``folder``."""
    files = [
        path.read_text().splitlines() for path in Path(root, folder).glob("part-*")
    ]
    return {lines[0] for lines in files}, sorted(
        line for lines in files for line in lines[1:]
    )


def get_partition_mtimes(zone, days) -> dict[Path, int]:
    return {
        p: p.stat().st_mtime_ns
        for day in days
        for p in Path(zone.folder(day)).iterdir()
    }
