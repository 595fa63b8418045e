from decimal import ROUND_HALF_UP, Decimal, localcontext

from starmart.functions.money import multiply_money, percent_of
from tests.support import make_df


def multiply_and_round_to_cents(*factors) -> Decimal:
    with localcontext(prec=80):
        product = Decimal(1)
        for factor in factors:
            product *= factor
        return product.quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_tax_is_exact_for_maximum_values(spark):
    price = Decimal("9999999999999999.99")
    rate = Decimal("999999999999999.999")
    rows = [
        (99_999, price, rate),
        (-99_999, price, rate),
        (2**31 - 1, price, Decimal("-1234.567")),
        (1, price, 50),
    ]
    lines = make_df(
        spark, "quantity int, price decimal(18,2), rate decimal(18,3)", rows
    )
    taxes = lines.select(percent_of("quantity * price", "rate")).collect()
    assert [tax for (tax,) in taxes] == [
        multiply_and_round_to_cents(*row, Decimal("0.01")) for row in rows
    ]


def test_high_precision_amount_is_rounded_only_once(spark):
    rows = [
        (Decimal(amount), Decimal(rate))
        for amount in ("0.01", "-0.01", "1e22")
        for rate in ("0.499999", "7.5")
    ]
    converted = make_df(spark, "amount decimal(28,2), rate decimal(18,6)", rows).select(
        multiply_money("amount", "rate")
    )
    assert [value for (value,) in converted.collect()] == [
        multiply_and_round_to_cents(*row) for row in rows
    ]
