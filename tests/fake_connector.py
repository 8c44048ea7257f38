"""A fake Spark data source that accepts the same options as the document store connector."""

import json

from pyspark.sql.datasource import DataSource, DataSourceReader

ADDRESS = "mongodb://store.example"
DATABASE = "hire"
DOCUMENTS = 300


class FakeConnector(DataSource):
    def reader(self, schema):
        assert schema.simpleString() == "struct<doc:string>"
        assert (self.options["connection.uri"], self.options["database"]) == (
            ADDRESS,
            DATABASE,
        )
        return FakeReader(
            self.options["collection"], json.loads(self.options["aggregation.pipeline"])
        )


class FakeReader(DataSourceReader):
    def __init__(self, collection, stages):
        self.collection, self.stages = collection, stages

    def read(self, partition):
        if self.collection == "locked":
            raise PermissionError("not authorized")
        assert self.stages[-1] == {"$project": {"doc": "$$ROOT"}}
        for index in range(self.stages[0].get("$limit", DOCUMENTS)):
            yield (
                json.dumps(
                    {
                        "_id": {"$oid": f"{index:024x}"},
                        "gear": [{"qty": {"$numberLong": "2"}}],
                    }
                ),
            )
