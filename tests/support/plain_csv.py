"""Reference implementations of character-by-character CSV parsing and per-file staging upserts."""

from collections import defaultdict

from martwright.model.feeds import Feed


def parse_csv(content: str, field_count: int) -> list[list[str | None]] | None:
    """Return the records after the header, or None if the file is malformed."""
    records, record, field, in_quotes, position = [], [], None, False, 0
    content += "\n"
    while position < len(content):
        char = content[position]
        pair = content[position : position + 2]
        position += 1
        if in_quotes and pair == '""':
            field, position = field + '"', position + 1
        elif char == '"':
            field, in_quotes = field or "", not in_quotes
        elif in_quotes or (char not in ",\n" and pair != "\r\n"):
            field = (field or "") + char
        elif char == ",":
            record, field = [*record, field], None
        elif char == "\n" and (record or field is not None):
            records.append([*record, field])
            record, field = [], None
    if in_quotes or any(len(record) != field_count for record in records[1:]):
        return None
    return records[1:]


def merge_files(target_rows: list[dict], files: list[dict], feed: Feed) -> list[dict]:
    """Upsert a feed's files into ``target_rows`` in place and return one log row per file."""
    rows_by_order = defaultdict(list)
    for row in target_rows:
        rows_by_order[row["ordernumber"]].append(row)
    log = []
    for file in sorted(
        files, key=lambda file: (file["delivered_at"], file["file_path"])
    ):
        if file["feed"] != feed.name:
            continue
        records = parse_csv(file["content"], len(feed.fields))
        inserted, updated, seen = 0, 0, {None}
        for values in records or []:
            record = dict(
                zip(feed.fields, values, strict=True), refresh_dt=file["delivered_at"]
            )
            order_number = record["ordernumber"]
            if order_number in seen:
                continue
            seen.add(order_number)
            if not rows_by_order[order_number]:
                rows_by_order[order_number].append(record)
                target_rows.append(record)
                inserted += 1
            for row in rows_by_order[order_number]:
                if any(row[name] != record[name] for name in feed.tracked):
                    row.update(
                        {name: record[name] for name in (*feed.tracked, "refresh_dt")}
                    )
                    updated += 1
        log.append(
            {
                "file_path": file["file_path"],
                "proc_name": f"src_{feed.name}_sales_load_csv",
                "rows_inserted": inserted,
                "rows_updated": updated,
                "outcome": "ERROR" if records is None else "SUCCESS",
            }
        )
    return log
