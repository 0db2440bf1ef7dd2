"""tessera: analytics operators and jobs written on the Spark DataFrame API.

Every operator is a plain ``DataFrame -> DataFrame`` function (see ``operators``),
column expressions live in ``functions``, parsers and validators of raw inputs in
``sources``, end-to-end jobs over a folder of tables in ``plans`` and stateful
stream operators in ``streaming``.
"""

__version__ = "0.1.0"
