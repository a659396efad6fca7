"""Tests that malformed CSV files fail instead of being partially read. All corrupted files are synthetic."""

import pytest

from martwright.plans.orders import job
from martwright.plans.orders.reports import summarize_warehouse
from martwright.plans.orders.star import OrderStar
from martwright.sources.csv_damage import MalformedFileError
from martwright.sources.csv_files import read_csv_feed, read_raw_csv
from martwright.sources.warehouse import Warehouse
from tests.comparison import collect_sorted_rows
from tests.samples import make_order, write_order_files


@pytest.fixture
def csv_file(tmp_path):
    def write_feed(records):
        (tmp_path / "feed.csv").write_text(f"line_no,a,b\n{records}", newline="")
        return str(tmp_path / "feed.csv")

    return write_feed


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize("record", ["2,1,250.00,1250.00", "2,x,y,", '2,"x,",y,,z'])
def test_extra_field_raises_even_with_column_pruning(
    spark, csv_file, record, multiline
):
    df = read_csv_feed(
        spark,
        csv_file(f"1,x,y\n\n{record}\n3,x,y\n"),
        {"a": "string"},
        multiline=multiline,
    )
    for action in (df.count, df.select("line_no").collect):
        with pytest.raises(
            Exception, match="more fields than the header, the first being 2"
        ):
            action()


def test_detects_extra_field_after_very_long_quoted_field(spark, csv_file):
    long_field = "line,\n" * 500_000
    with pytest.raises(Exception, match="more fields than the header"):
        read_raw_csv(spark, csv_file(f'1,x,y\n2,"{long_field}",y,z\n')).count()


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize(
    "records",
    ['1,"x,y\n2,x,y\n', '1,x,"y\n2,x,y\n', '1,x,"', '1,x,"""\n', '1,"a\n",y\n2,x,"\n'],
)
def test_unclosed_quote_raises(spark, csv_file, records, multiline):
    with pytest.raises(MalformedFileError, match="not closed in .*feed.csv"):
        read_raw_csv(spark, csv_file(records), multiline=multiline)


def test_unescaped_quote_raises_instead_of_merging_records(spark, csv_file):
    with pytest.raises(Exception, match="Unescaped quote"):
        read_raw_csv(
            spark, csv_file("0,x,y\n" * 9 + '1,"x,y\n2,x,y\n3,"x",y\n4,"a\nb",y\n')
        ).count()


def test_parses_valid_edge_case_records(spark, csv_file, configure):
    configure({"spark.sql.files.maxPartitionBytes": "100000"})
    long_field = 'a,"b"\n' * 300_000
    records = f'1,12" plate,"""\n"\n2,"a,\n",",\n,"\n3,"short, only"\n4,"{long_field.replace(chr(34), 2 * chr(34))}"'
    assert collect_sorted_rows(read_raw_csv(spark, csv_file(records))) == [
        (1, '12" plate', '"\n'),
        (2, "a,\n", ",\n,"),
        (3, "short, only", None),
        (4, long_field, None),
    ]


@pytest.mark.parametrize(
    ("multiline", "first"), [(True, '1,"x\n",y'), (True, '1,",\n",y'), (False, "1,x,y")]
)
def test_fail_early_detects_extra_field_before_parsing(
    spark, csv_file, multiline, first
):
    path = csv_file(f'{first}\n2,"x,",y,z\n3,x,y\n')
    with pytest.raises(
        MalformedFileError, match="more fields than the header in .*feed.csv"
    ):
        read_csv_feed(
            spark, path, {"a": "string"}, multiline=multiline, fail_early=True
        )


def test_quoted_commas_are_not_counted_as_extra_fields(spark, csv_file, configure):
    configure({"spark.sql.files.maxPartitionBytes": "20"})
    path = csv_file('1,"a,b,c,d",y\n2,"\na,b,c,d\n,,,,",y\n3,12" plate,"x\n"",,,,\n"\n')
    assert collect_sorted_rows(
        read_csv_feed(spark, path, {"a": "string", "b": "string"}, fail_early=True)
    ) == [
        (1, "a,b,c,d", "y"),
        (2, "\na,b,c,d\n,,,,", "y"),
        (3, '12" plate', 'x\n",,,,\n'),
    ]


def test_extra_field_after_quoted_newline_raises_at_parse_time(spark, csv_file):
    df = read_csv_feed(
        spark, csv_file('1,"x\nx",y,z\n'), {"a": "string"}, fail_early=True
    )
    with pytest.raises(
        Exception, match="more fields than the header, the first being 1"
    ):
        df.count()


def test_batch_with_extra_field_is_rejected_before_validation(spark, tmp_path):
    source_dir = write_order_files(tmp_path, {1: [make_order("O1"), make_order("O2")]})
    path = tmp_path / "orders_batch_1.csv"
    path.write_text(path.read_text().rstrip() + ",x\n")
    with pytest.raises(MalformedFileError, match="more fields than the header"):
        job.read_batch(spark, source_dir, 1)


def test_malformed_batch_changes_no_data_and_corrected_batch_loads_on_resume(
    spark, tmp_path
):
    batches = {
        label: [make_order(f"{label}-{i}") for i in range(100)]
        for label in ("quote", "surplus")
    }
    source_dir = write_order_files(tmp_path / "in", batches)
    output_paths = (f"{tmp_path}/dw", f"{tmp_path}/out")
    for label, malformed_prefix in {
        "quote": '"quote-2,',
        "surplus": "surplus-2,,",
    }.items():
        path = tmp_path / "in" / f"orders_batch_{label}.csv"
        path.write_text(path.read_text().replace(f"{label}-2,", malformed_prefix))

    runs = job.run(spark, source_dir, *output_paths).runs
    assert [(run.status, run.rows_read, bool(run.error_message)) for run in runs] == [
        ("failed", 0, True)
    ] * 2
    assert collect_sorted_rows(
        summarize_warehouse(OrderStar(Warehouse(spark, output_paths[0])))
    ) == [(0, 0, 0, 0, 0)]

    runs = job.run(
        spark, write_order_files(tmp_path / "in", batches), *output_paths, resume=True
    ).runs
    assert [(run.status, run.rows_loaded) for run in runs] == [("success", 100)] * 2
