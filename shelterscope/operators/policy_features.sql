-- Policy columns under a policy_ prefix.
SELECT policy_id, family AS policy_family, note AS policy_note,
       shelter0 AS policy_shelter0, shelter1 AS policy_shelter1, shelter2 AS policy_shelter2,
       shelter3 AS policy_shelter3, shelter4 AS policy_shelter4, shelter5 AS policy_shelter5,
       "sum" AS policy_sum, "min" AS policy_min, "max" AS policy_max
FROM shelter_policies
