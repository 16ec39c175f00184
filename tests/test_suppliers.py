"""Case, accents and white space never split a supplier."""

import pytest

from tradecast.operators.suppliers import supplier_key


@pytest.mark.parametrize(("name", "key"), [
    (None, ""), ("  ", ""), (" Kilombero   Sugar\t", "kilombero sugar"), ("ÉCOLE Ñandú", "ecole nandu"),
    ("École", "ecole"), ("İzmir", "izmir"), ("Straße", "straße"), ("Øst", "øst")])
def test_keys(spark, name, key):
    assert spark.createDataFrame([(name,)], "n string").select(supplier_key("n")).first()[0] == key
