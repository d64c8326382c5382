"""Ready-made jobs: each reads the tables of one folder and runs an operator.

Every job is a function ``job(spark, folder, **settings) -> DataFrame`` whose
settings default to the standard report parameters, so a scheduler can call
it with just a session and the data folder.
"""
