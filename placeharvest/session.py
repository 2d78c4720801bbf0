"""Spark session configuration for the jobs."""

from pyspark.sql import SparkSession

# By default the JVM rejects an XPath with over 100 operators or 10 groups, and an element with
# over 10,000 attributes. Repaired pages have no DTD, so the entity limits keep their defaults.
XML_JVM_OPTIONS = "-Djdk.xml.xpathExprOpLimit=0 -Djdk.xml.xpathExprGrpLimit=0 -Djdk.xml.elementAttributeLimit=0"

_JAVA_OPTION_KEYS = (
    "spark.driver.defaultJavaOptions",
    "spark.executor.defaultJavaOptions",
)

SPARK_CONF = {
    **dict.fromkeys(_JAVA_OPTION_KEYS, XML_JVM_OPTIONS),
    # Speculative execution would send duplicate HTTP requests.
    "spark.speculation": "false",
}


def lifts_xml_limits(spark: SparkSession) -> bool:
    return all(XML_JVM_OPTIONS in spark.conf.get(key, "") for key in _JAVA_OPTION_KEYS)
