"""Java UDFs for functionality that the JVM provides but this Python environment lacks.

The Java sources live next to this module. They are compiled once per session with Janino, the
compiler bundled with Spark, so neither a JDK nor a prebuilt JAR is required.
"""

import io
import threading
import uuid
import zipfile
from pathlib import Path
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function
from pyspark.sql.types import DataType, StructType

from cardloom.errors import ConfigurationError
from cardloom.sources import storage
from cardloom.workspace import resolve_output_folder

_registered_udfs: WeakKeyDictionary[SparkSession, set[str]] = WeakKeyDictionary()
_loaded_classes: WeakKeyDictionary[SparkSession, dict[str, JavaObject]] = (
    WeakKeyDictionary()
)
_registration_lock = threading.RLock()


def call_java_udf(
    spark: SparkSession, class_name: str, result_type: str, *arguments: Column
) -> Column:
    """Call the UDF defined in ``<class_name>.java``, registering it on first use."""
    udf_name = f"cardloom_{class_name.lower()}"
    with _registration_lock:
        if udf_name not in _registered_udfs.setdefault(spark, set()):
            java_udf = new_java_object(spark, class_name)
            java_type = spark._jsparkSession.parseDataType(
                DataType.fromDDL(result_type).json()
            )
            spark._jsparkSession.udf().register(udf_name, java_udf, java_type)
            _registered_udfs[spark].add(udf_name)
    return call_function(udf_name, *arguments)


def map_partitions(
    df: DataFrame, java_func: JavaObject, schema: str | StructType
) -> DataFrame:
    """Apply a Java ``MapPartitionsFunction<Row, Row>`` to a batch or streaming DataFrame."""
    spark = df.sparkSession
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    encoder = encoders.row(spark._jsparkSession.parseDataType(output_schema.json()))
    return DataFrame(df._jdf.mapPartitions(java_func, encoder), spark)


def get_serializable_hadoop_conf(spark: SparkSession) -> JavaObject:
    """Return the session's Hadoop configuration, wrapped so it can be serialized with a task."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return spark._jvm.org.apache.spark.util.SerializableConfiguration(hadoop_conf)


def new_java_object(spark: SparkSession, class_name: str) -> JavaObject:
    """Instantiate the class in ``<class_name>.java`` and make it available to the executors."""
    with _registration_lock:
        if class_name not in _loaded_classes.setdefault(spark, {}):
            _loaded_classes[spark][class_name] = _compile_and_load_class(
                spark, class_name
            )
        return _loaded_classes[spark][class_name].newInstance()


def _compile_and_load_class(spark: SparkSession, class_name: str) -> JavaObject:
    """Compile and load a class, distributing it to executors as a JAR in the shared folder."""
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    try:
        compiler.cook(
            Path(__file__).with_name(f"{class_name}.java").read_text(encoding="utf-8")
        )
    except Py4JJavaError as error:
        raise ConfigurationError(
            f"{class_name} needs a full Java runtime, with the module java.desktop: "
            f"{error.java_exception.getMessage()}"
        ) from error

    jar_buffer = io.BytesIO()
    with zipfile.ZipFile(jar_buffer, "w") as archive:
        for name, bytecode in compiler.getBytecodes().items():
            archive.writestr(name.replace(".", "/") + ".class", bytes(bytecode))
    jar_path = storage.qualify_path(
        spark, f"{resolve_output_folder(spark, None)}/{uuid.uuid4().hex}.jar"
    )
    storage.write_bytes(spark, jar_path, jar_buffer.getvalue())
    spark.sql(f'ADD JAR "{jar_path}"')
    class_loader = spark._jsparkSession.sharedState().jarClassLoader()
    return class_loader.loadClass(f"cardloom.{class_name}")
