SELECT * FROM catalog
