"""Pure-Python reference implementations of the SCD loads, used to verify the Spark operators."""

from dataclasses import dataclass


@dataclass
class Record:
    row_no: int
    key: int | None
    name: str | None
    address: str | None


def get_effective_records(batch, rules):
    records = [Record(*row) for row in sorted(batch, key=lambda row: row[0])]
    if rules.null_keys == "skip":
        records = [record for record in records if record.key is not None]
    if rules.on_duplicate == "last":
        latest_by_key = {record.key: record for record in records}
        records = [r for r in records if r.key is None or latest_by_key[r.key] is r]
    return records


def find_matching_rows(rows, record):
    return [row for row in rows if record.key is not None and row[0] == record.key]


def has_matching_record(row, records):
    return any(find_matching_rows([row], record) for record in records)


def type2(target_rows, batch, rules, load_date):
    records = get_effective_records(batch, rules)
    historical = [
        r
        for r in target_rows
        if r[5] is False or (r[5] is None and rules.untouched != "drop")
    ]
    matched = [
        list(row) for row in target_rows if row[5] and has_matching_record(row, records)
    ]
    unmatched = [
        row for row in target_rows if row[5] and not has_matching_record(row, records)
    ]
    inserted = []
    for record in records:
        new_version = [record.key, record.name, record.address, load_date, None, True]
        if rules.multiplies:
            key_matches = find_matching_rows(matched, record)
            inserted += [list(new_version) for _ in key_matches or [None]]
        else:
            key_matches = [
                row for row in find_matching_rows(matched + inserted, record) if row[5]
            ]
            if (
                rules.skip_unchanged
                and key_matches
                and all(row[1:3] == new_version[1:3] for row in key_matches)
            ):
                continue
            inserted.append(new_version)
        for row in key_matches:
            row[4:] = load_date, False
        if rules.on_duplicate == "fanout":
            inserted += key_matches
    if rules.untouched == "close":
        unmatched = [
            row if row[0] is None else (*row[:4], load_date, False) for row in unmatched
        ]
    retained = [] if rules.untouched == "drop" else unmatched
    return (
        historical
        + retained
        + inserted
        + ([] if rules.on_duplicate == "fanout" else matched)
    )


def type3(target_rows, batch, rules):
    def update_address(row, record):
        if not (rules.skip_unchanged and row[2] == record.address):
            row[2:] = record.address, row[2]
        return row

    records = get_effective_records(batch, rules)
    matched = [list(row) for row in target_rows if has_matching_record(row, records)]
    inserted = []
    for record in records:
        key_matches = find_matching_rows(
            matched if rules.multiplies else matched + inserted, record
        )
        if not key_matches:
            inserted.append([record.key, record.name, record.address, None])
        elif rules.on_duplicate == "fanout":
            inserted += [update_address(list(row), record) for row in key_matches]
        else:
            for row in key_matches * (
                len(key_matches) if rules.on_duplicate == "rowwise" else 1
            ):
                update_address(row, record)
    return (
        _get_untouched_rows(target_rows, records, rules)
        + inserted
        + _get_surviving_rows(matched, rules)
    )


def type4(target_rows, batch, rules, load_date):
    """Return the updated current table and the rows to append to the history table."""
    records = get_effective_records(batch, rules)
    matched = [list(row) for row in target_rows if has_matching_record(row, records)]
    inserted, archived = [], []
    for record in records:
        new_values = [record.name, record.address]
        key_matches = find_matching_rows(
            matched if rules.multiplies else matched + inserted, record
        )
        if not key_matches or rules.on_duplicate == "fanout":
            inserted.append([record.key, *new_values])
            archived += [(*row, load_date) for row in key_matches]
            continue
        for row in key_matches * (
            len(key_matches) if rules.on_duplicate == "rowwise" else 1
        ):
            if not (rules.skip_unchanged and row[1:] == new_values):
                archived.append((*row, load_date))
                row[1:] = new_values
    return (
        _get_untouched_rows(target_rows, records, rules)
        + inserted
        + _get_surviving_rows(matched, rules),
        archived,
    )


def _get_untouched_rows(target_rows, records, rules):
    return [
        row
        for row in target_rows
        if rules.untouched == "keep" and not has_matching_record(row, records)
    ]


def _get_surviving_rows(matched, rules):
    return [] if rules.on_duplicate == "fanout" else matched
