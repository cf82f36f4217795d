"""The five-table film catalogue: schema, storage, constraints, DML, SQL access and export."""
