"""Person records that belong together because they share contact data.

All tables that are joined here grow with the number of persons, so the joins are asked to merge sorted rows: files that
look small would otherwise be sent whole through the driver, at many times their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.session import stored
from spokes.sources import read_table


def contact_links(persons: DataFrame) -> DataFrame:
    """Rows (person, contact) for every email address and phone number that two persons or more have."""
    email = F.lower(F.btrim("email_address", F.lit(" ")))
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    contacts = F.array(F.when(email.rlike(r"\A[^@]+@[^@]+\z"), F.concat(F.lit("e"), email)), F.when(digits != "", F.concat(F.lit("p"), digits)))
    links = persons.select(F.col("business_entity_id").alias("person"), F.explode(contacts).alias("contact")).filter("contact is not null").distinct()
    shared = links.groupBy("contact").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("contact")
    return links.join(shared.hint("merge"), "contact", "left_semi")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Per person, the smallest person that links reach over any number of steps: (person, smallest).

    Each round hands the smallest known person on through every contact, and then takes over what that person knows. So
    the distance covered grows by itself and long chains need few rounds. A contact of many persons costs a row for each.
    """
    links = stored(links.select("person", "contact"))
    known = links.select("person", F.col("person").alias("smallest")).distinct()
    while True:
        through = links.join(known.hint("merge"), "person").groupBy("contact").agg(F.min("smallest").alias("least"))
        near = links.join(through.hint("merge"), "contact").groupBy("person").agg(F.min("least").alias("near"))
        further = known.select(F.col("person").alias("near"), F.col("smallest").alias("far"))
        found = stored(known.join(near.hint("merge"), "person").join(further.hint("merge"), "near").select("person", F.least("near", "far").alias("now"), "smallest"))
        known = found.select("person", F.col("now").alias("smallest"))
        if found.filter("now < smallest").isEmpty():
            return known


def person_contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person with the group of records that shared email addresses and phone numbers connect, and its size."""
    persons = read_table(spark, data_dir, "persons").select("business_entity_id", "email_address", "phone_number")
    groups = smallest_reachable(contact_links(persons))
    sizes = groups.groupBy("smallest").agg(F.count(F.lit(1)).alias("group_size"))
    grouped = groups.join(sizes.hint("merge"), "smallest").select(F.col("person").alias("business_entity_id"), F.col("smallest").alias("group_id"), "group_size")
    return persons.select("business_entity_id").join(grouped.hint("merge"), "business_entity_id", "left").select(
        "business_entity_id", F.coalesce("group_id", "business_entity_id").alias("group_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size")
    )
