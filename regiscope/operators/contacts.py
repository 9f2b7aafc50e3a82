"""Companies tied by a phone, an e-mail or an address that they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscope.functions import blank_to_null, digits_only, fold_name, id_key, id_root, trim_space
from regiscope.operators.components import connected_components

#: Companies of one contact are dealt over so many groups, so that an accountant's phone doesn't fill one task.
_DEALT = 64


def _contacts() -> Column:
    """The row's phone, e-mail and address, each marked by its kind; NULL where it has none that can tie companies."""
    email = F.lower(trim_space("email"))
    street, post_code = fold_name("logradouro"), blank_to_null(digits_only("cep"))
    return F.array(
        F.concat(F.lit("t"), blank_to_null(digits_only("telefone"))),
        F.when(F.contains(email, F.lit("@")), F.concat(F.lit("e"), email)),
        F.when(street.rlike("[0-9]"), F.concat(F.lit("a"), post_code, F.lit(" "), street)))


def company_contacts(registry: DataFrame) -> DataFrame:
    """Distinct ``contato, empresa``: each contact of a company, which is the 8-digit root of 14-digit ids, as a number."""
    rows = registry.select(id_root(id_key("cnpj")).cast("int").alias("empresa"), F.explode(_contacts()).alias("contato"))
    return rows.where("empresa is not null and contato is not null").distinct()


def contact_links(contacts: DataFrame) -> DataFrame:
    """Pairs (a, b) that tie all companies of each contact together, about one per company and contact.

    Companies of a contact first link to the smallest of their own share, and those to the smallest of all.
    """
    dealt = contacts.withColumn("parte", F.pmod(F.xxhash64("empresa"), F.lit(_DEALT)))
    leaders = dealt.groupBy("contato", "parte").agg(F.min("empresa").alias("b"))
    heads = leaders.groupBy("contato").agg(F.min("b").alias("c"))
    near = dealt.join(leaders, ["contato", "parte"]).select(F.col("empresa").alias("a"), "b")
    return near.unionAll(leaders.join(heads, "contato").select(F.col("b").alias("a"), F.col("c").alias("b"))).where("a <> b").distinct()


def contact_groups(registry: DataFrame, path: str) -> DataFrame:
    """``raiz, grupo, n_empresas`` of every company that shares a contact, directly or through others; steps are written under ``path``."""
    found = connected_components(contact_links(company_contacts(registry)), path)
    members = found.unionAll(found.select(F.col("root").alias("node"), "root").distinct())
    sizes = found.groupBy("root").agg((F.count("*") + 1).alias("n_empresas"))

    def name(company: str) -> Column:
        return F.lpad(F.col(company).cast("string"), 8, "0")

    return members.join(sizes, "root").select(name("node").alias("raiz"), name("root").alias("grupo"), "n_empresas")
