SELECT topic, "partition", "offset", batch_id, kafkaTopic, pkg, uuid, rectime, date, entry1, nameId, name, cid,
  specId, actor, area, cat, director, "year", mark, topicId, topicCid, topicTitle, topicType, channel, ip,
  bdModel, region, city, verCode, isVip, duration, playPerc, page, prevPage, session, corrupt
FROM enriched
